import pytest

from tabulon.plans import outbreak
from tabulon.sources.schemas import CASES_AFRICA, CASES_NONAFRICA

from .oracle import assert_same

QUERIES = ["build_combined_cases", "africa_death_percentage", "nonafrica_rows_by_region",
           "top_countries_by_cases", "cases_by_region", "countries_by_region",
           "endemic_country_counts"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(outbreak, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(outbreak, f"{name.upper()}_SQL"))


def test_edge_cases(spark):
    africa = spark.createDataFrame(
        [("Ghana", 15, 1, 1), ("Ghana", 15, 1, 1), ("Chad", 0, 0, 2), ("Mali", 3, None, 1),
         ("Togo ", 5, 0, 0)], CASES_AFRICA)
    nonafrica = spark.createDataFrame(
        [("Europe", "Spain", 7), ("Europe", "Spain", 7), (None, "Peru", 2), ("Africa", "Ghana", 15),
         ("Europe", "Ghana", 4)], CASES_NONAFRICA)
    pct = sorted(tuple(r) for r in outbreak.death_percentage(africa).collect())
    assert [(c, t, str(p)) for c, t, d, p in pct] == [
        ("Chad", 0, "None"), ("Ghana", 16, "6.3"), ("Ghana", 16, "6.3"), ("Mali", None, "None")]
    combined = outbreak.combine_cases(nonafrica, africa)
    rows = sorted((tuple(r) for r in combined.collect()), key=str)
    assert len(rows) == 7  # Spain once, Ghana/Africa once, Ghana/Europe, Peru, Chad, Mali, Togo
    ends = {r["classification"]: r["n_countries"] for r in outbreak.endemic_country_counts(combined).collect()}
    assert ends == {"Endemic": 4, "Non-endemic": 3}
