import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size long, leaks string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls everywhere, empty and long texts, repeats, and names that clash with results."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [
        (5, base, "en", "a", 1, "x"), (3, base.replace(" ", "\t\n"), "en", "a", 1, "x"),
        (9, base.replace("word59", "other"), "en", "b", 1, None), (9, base.replace("word59", "other"), "en", "b", 1, None),
        (None, base, None, None, None, None), (1, None, "en", "b", 1, "x"), (2, "", None, "b", 1, "x"),
        (4, " \n ", "fr", "c", 1, "x"), (6, "Hello", "fr", None, 1, "x"), (7, "hello", "fr", "c", 1, "x"),
        (8, " ".join(f"w{i % 9973}" for i in range(40000)), "en", "c", 1, "x"), (10, "12 34 !!", None, "c", 1, "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
