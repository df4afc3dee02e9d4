import pytest

from tabulon.plans import ingest, ratings
from tabulon.sources.delimited import read_delimited, write_delimited
from tabulon.sources.schemas import MOVIES

from .oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_file_round_trip_gives_the_enriched_rows(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(ingest.run_ingest_rating_files(spark, root), root, ratings.ENRICHED_SQL)


def test_delimited_text_keeps_nulls_and_accents(spark, tmp_path):
    # made-up titles: an accent, a colon, a quote, an empty and a NULL genre list
    rows = [(1, 'Café: "Noir" (1999)', "Drama|Crime"), (2, "Ölçü, The (2001)", ""), (3, "X (2002)", None)]
    df = spark.createDataFrame(rows, MOVIES)
    path = str(tmp_path / "movies.dat")
    write_delimited(df, path, encoding="ISO-8859-1")
    back = read_delimited(spark, path, MOVIES, encoding="ISO-8859-1")
    # unquoted text has no way to mark an empty value: it reads back as NULL
    want = [(i, t, None if g == "" else g) for i, t, g in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)


def test_rows_that_do_not_fit_are_rejected_with_reasons(spark, tmp_path):
    # made-up catalogue lines: a bad number, a bad date and year, a broken line, and two good rows
    lines = ['{"item_id": "1", "title": " A ", "year_of_publication": "2006", "date_added": "2020-02-29"}', '{"item_id": "x2", "title": "B"}',
             '{"item_id": "3", "date_added": "2020-02-30", "year_of_publication": "06"}', '{"item_id": "4", "ti', '{"title": "", "item_id": "5"}']
    (tmp_path / "rows.json").write_text("\n".join(lines))
    good, bad = ingest.load_catalogue_text(spark, [str(tmp_path)])
    assert sorted((r.item_id, r.title, str(r.year_of_publication), str(r.date_added)) for r in good.collect()) == [
        (1, " A ", "2006-01-01", "2020-02-29"), (5, "", "None", "None")]
    assert sorted(r.reasons for r in bad.collect()) == [["item_id: x2"], ["unreadable line"], ["year_of_publication: 06", "date_added: 2020-02-30"]]
    assert lines[3] in {r.text for r in bad.collect()}


def test_characters_that_an_encoding_lacks_are_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)character"):
        write_delimited(spark.createDataFrame([(1, "漢字", None)], MOVIES), str(tmp_path / "x"), encoding="ISO-8859-1")
