"""A search through the stored index finds what a full read finds, and reads fewer files."""

import pytest

from lexifield.operators.sentence_index import files_with_terms, sentences_with_terms, write_sentence_index
from lexifield.plans.reviews import search_sentences

SENTENCES = ["The first well", "a zebra\nSings", "Été à Zürich", "", None, "wellness first", "🎻🎺 zeb ebra", "x", "first", "zebra"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "of sentences")
    rows = [("f.txt", i, 0, s) for i, s in enumerate(SENTENCES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, sentence_no int, sentence string").coalesce(1)
    write_sentence_index(df, path, per_file=1)
    return path, df


@pytest.mark.parametrize("terms,most_files", [
    (["first", "well"], 2), (["ZEBRA"], 3), (["a\ns"], 1), (["zürich"], 1), (["🎻🎺 z"], 1), (["x"], 10), ([], 10), (["absent"], 0), (["st", "first"], 3),
])
def test_same_sentences_from_fewer_files(spark, index, terms, most_files):
    path, df = index
    found = sentences_with_terms(spark, path, terms)
    rows = lambda of: sorted((r.line_no, r.sentence or "") for r in search_sentences(of, terms).collect())
    assert rows(found) == rows(df)
    assert found.count() <= most_files and (most_files == 10 or len(files_with_terms(spark, path, terms)) <= most_files)


def test_no_sentences(spark, index, tmp_path):
    write_sentence_index(index[1].limit(0), str(tmp_path / "none"))
    assert sentences_with_terms(spark, str(tmp_path / "none"), ["first"]).count() == 0
