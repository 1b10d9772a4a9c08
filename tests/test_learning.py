"""Tests for the list classifier. All cell values, names and addresses are synthetic."""

import random

from tests.brute_force import row_multiset
from unwide.learning.list_cells import ListClassifier, accuracy

CELLS_SCHEMA = "text string, is_list boolean"


def generate_labeled_cells(seed, n):
    rng = random.Random(seed)

    def random_word():
        return "".join(rng.choices("aeioulmnrst", k=6))

    def random_cell():
        return rng.choice(
            [
                (", ".join(random_word() for _ in range(rng.randint(2, 5))), True),
                (
                    ",".join(f"R{rng.randrange(99)}" for _ in range(rng.randint(2, 4))),
                    True,
                ),
                (f"{rng.randrange(10**4, 10**8):,}.50", False),
                (
                    f"{rng.randrange(99)} {random_word().title()} Road, {random_word().title()}",
                    False,
                ),
                (
                    f"{random_word().title()} {random_word()}, {random_word()} {random_word()}.",
                    False,
                ),
            ]
        )

    return [random_cell() for _ in range(n)]


def test_saved_model_classifies_unseen_cells(table, tmp_path):
    edge_cases = [(None, True), ("", None), (",", False), ("x, " * 20_000, None)]
    model = ListClassifier.train(
        table(CELLS_SCHEMA, generate_labeled_cells(0, 300) + edge_cases),
        "text",
        "is_list",
    )
    model.save(str(tmp_path / "model"))

    test_df = table(CELLS_SCHEMA, generate_labeled_cells(1, 200) + edge_cases)
    scored_df = ListClassifier.load(str(tmp_path / "model")).score(test_df, "text")
    assert accuracy(scored_df, "is_list").first().accuracy >= 0.97
    assert row_multiset(scored_df) == row_multiset(model.score(test_df, "text"))


def test_score_defaults_to_one_half_without_labeled_text(table):
    cells_df = table(CELLS_SCHEMA, [("a, b", None), (None, True)])
    scored_df = ListClassifier.train(cells_df, "text", "is_list").score(
        cells_df, "text"
    )
    assert row_multiset(scored_df.select("text", "list_score")) == row_multiset(
        [("a, b", 0.5), (None, None)]
    )
