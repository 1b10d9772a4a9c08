"""Small sample tables shared across tests. All names and addresses are fictional."""

from unwide import FD, JD, MVD

ENROLLMENT_SCHEMA = (
    "student_id int, first_name string, last_name string, course string, professor string, "
    "professor_email string, course_start string, course_end string, classroom string"
)
ENROLLMENT_ROWS = [
    (1, "Mia", "Hale", "ALG", "Ito", "ito@example.org", "1/8/2024", "5/3/2024", "R1"),
    (1, "Mia", "Hale", "NET", "Orr", "orr@example.org", "2/5/2024", "6/7/2024", "R2"),
    (2, "Leo", "Voss", "ALG", "Ito", "ito@example.org", "1/8/2024", "5/3/2024", "R1"),
    (2, "Leo", "Voss", "NET", "Ito", "ito@example.org", "2/5/2024", "6/7/2024", "R3"),
    (3, "Ana", "Quinn", "NET", "Orr", "orr@example.org", "2/5/2024", "6/7/2024", "R2"),
    (4, "Kai", "Berg", "GEO", "Paz", "paz@example.org", "3/4/2024", "7/12/2024", "R4"),
    (5, "Zoe", "Marsh", "NET", "Orr", "orr@example.org", "2/5/2024", "6/7/2024", "R2"),
]
ENROLLMENT_KEY = ("student_id", "course")

# Course NET has two professors, which violates course -> professor. All four MVDs are violated too.
ENROLLMENT_FDS = [
    FD("student_id", ["first_name", "last_name"]),
    FD("course", ["course_start", "course_end", "professor"]),
    FD("professor", "professor_email"),
]
ENROLLMENT_MVDS = [
    MVD("course", "professor"),
    MVD("course", "classroom"),
    MVD("student_id", "course"),
    MVD("student_id", "professor"),
]

ABC = "a int, b int, c int"
TRIANGLE_JD = JD.omitting_each("abc")

# The three-way decomposition is lossless, but every two-way decomposition is lossy.
TRIANGLE_ROWS = [(1, 1, 2), (1, 2, 1), (2, 1, 1), (1, 1, 1)]

# For each a, the rows form the Cartesian product of its b and c values.
PRODUCT_ROWS = [(a, b, c) for a in (1, None) for b in (1, 2, None) for c in (a, 7)]
