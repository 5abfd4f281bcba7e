import pytest

WORDS = ("river stone cloud amber quiet walk seven lantern under maple winter song paper bridge "
         "field copper eleven window silver garden morning travel ocean").split()


def prose(start: int, count: int) -> str:
    """Made-up text without repeated stretches."""
    return " ".join(WORDS[(start * 7 + i * i + i * start) % len(WORDS)] for i in range(count))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests: null, empty, blank, repeated, very long and
    non-Latin texts, a null id, and columns named like those used inside."""
    texts = [None, "", " \n\t ", prose(1, 40), prose(1, 40), prose(2, 9000), "Één café — naïve  été.\n\nОна пишет.",
             "a", prose(3, 60).upper(), "x  y \x1c z   q", "<|endoftext|> don't stop"]
    rows = [(i, text, "k", 1, i) for i, text in enumerate(texts)]
    rows += [rows[3], (None, "without an id", "k", 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, part int, row long")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
