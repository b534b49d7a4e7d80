"""Sessions come from the tests above; this folder adds the rows that every operator has to take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies string, line string"
SENTENCE = " ".join(a + b for a in "abcdefgh" for b in "stuvwxyz")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, very long and repeated texts, missing ids, and columns named like results."""
    texts = [None, "", " \t\n", SENTENCE, SENTENCE, "one", "ünï çödé x", "a " * 30000, "x" * 50000, f"{SENTENCE}\n{SENTENCE}"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", 1, "c", "l") for i, t in enumerate(texts)]
    rows += [rows[3], (None, SENTENCE, None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
