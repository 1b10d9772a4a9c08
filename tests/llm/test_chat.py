"""Tests for chat formatting and round-trip parsing. All turns are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.conftest import LONG_TEXT, collect_by_id
from unwide.llm.chat import PARTS_TYPE, conversation_digests, format_conversations
from unwide.llm.chat_template import (
    AttachmentTokenCosts,
    TurnFlattener,
    escape,
    parse_turns,
    unescape,
)

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ["<|end|>", "<|image|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"]
adversarial_text = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<|[\\/s> \n", "INST]"])
).map("".join)


def expected_digests(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    sha256 = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    return len(turns), sha256[0], len(loss_text), sha256[1]


def collect_digests(formatted):
    columns = "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    return collect_by_id(conversation_digests(formatted), *columns)


@given(adversarial_text)
def test_escape_removes_control_tokens_and_round_trips(text):
    assert not any(token in escape(text) for token in CONTROL_TOKENS)
    assert unescape(escape(text)) == text


@given(adversarial_text, st.lists(adversarial_text))
def test_role_and_text_cannot_inject_turns(role, texts):
    turn = TurnFlattener(
        role, [{"type": "text", "text": text} for text in texts], AttachmentTokenCosts()
    )
    assert list(parse_turns(turn.text * 2)) == [(role, "".join(texts))] * 2


def test_attachments_become_placeholders_with_token_counts(table):
    question = [
        {"type": "text", "text": "Compare"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [{"text": "See"}, {"type": "image", "uri": "d.png"}, {"text": "<|audio|>"}]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns = table(f"conv_id long, turn long, role string, parts {PARTS_TYPE}", rows)
    (row,) = format_conversations(turns, content_col="parts").collect()
    assert row.text == (
        "<|turn|>user<|says|>Compare<|image|><|audio|><|document|><|end|>"
        "<|turn|>assistant<|says|>See<|image|><\\|audio|><|end|><|turn|>user<|says|><|end|>"
    )
    token_counts = [(a.uri, a.tokens) for a in row.attachments]
    assert token_counts == [
        ("a.png", 3),
        ("b.wav", 38),
        ("c.pdf", 2048),
        ("d.png", 256),
    ]
    assert all(row.text.startswith(f"<|{a.kind}|>", a.offset) for a in row.attachments)
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "See",
        "<\\|audio|>",
    ]
    assert 9 + 6 <= row.n_tokens - sum(tokens for _, tokens in token_counts) <= 9 + 15


def test_long_conversation_is_split_and_round_trips(table):
    turns = [
        (("user", "assistant")[i % 2], f"</s>[INST] {i} [/INST]") for i in range(1_000)
    ]
    rows = [(7, i - 300, role, text) for i, (role, text) in enumerate(turns)]
    formatted = format_conversations(
        table(SCHEMA, rows[::-1]), segment_turns=50, piece_chars=900
    )
    assert max(len(row.text) for row in formatted.collect()) <= 900
    assert collect_digests(formatted) == {7: expected_digests(turns)}


def test_whole_flag_is_set_only_for_unsplit_conversations(table):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    rows += [(2, 3, "user", "a"), (2, 4, "assistant", "b")]
    rows += [(3, 0, "user", "a" * 90), (3, 1, "assistant", "b")]
    formatted = format_conversations(
        table(SCHEMA, rows), segment_turns=4, piece_chars=100
    )
    flags = sorted((row.conv_id, row.whole) for row in formatted.collect())
    assert flags == [(1, True), (2, False), (2, False), (3, False), (3, False)]
    expected = {
        i: expected_digests([row[2:] for row in rows if row[0] == i]) for i in (1, 2, 3)
    }
    assert collect_digests(formatted.repartition(3)) == expected


def test_edge_case_rows(table):
    rows = [(1, None, "assistant", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, 1, "assistant", "twice \U0001f600")] * 2 + [(1, 2, None, None)]
    rows += [
        (2, 2**63 - 1, "assistant", LONG_TEXT),
        (3, 0, "assistant", ""),
        (None, 0, "user", ""),
    ]
    df = table(f"{SCHEMA}, parts int, segment int", [(*row, 0, 0) for row in rows])
    first_turns = [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice \U0001f600")] * 2,
        ("", ""),
    ]
    assert collect_digests(format_conversations(df)) == {
        1: expected_digests([*first_turns, ("assistant", "last")]),
        2: expected_digests([("assistant", LONG_TEXT)]),
        3: expected_digests([("assistant", "")]),
    }
    assert collect_digests(format_conversations(table(SCHEMA, []))) == {}
