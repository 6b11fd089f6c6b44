"""Test sketch-based estimates and association rules against exact brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from comarca.queries import analyses, sql
from tests.helpers import assert_rows, collect_rows, run_sql
from tests.odd_landing import generate_edge_case_tables, write_landing


@pytest.fixture(scope="module", params=["landed", "odd"])
def landing(request, tmp_path_factory):
    if request.param == "landed":
        return request.getfixturevalue("data_dir")
    return write_landing(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="module")
def log(landing):
    return pd.read_parquet(f"{landing}/contact_log.parquet")


@pytest.fixture(scope="module")
def incomes(landing):
    columns, rows = run_sql(sql.build_statement("parsed_income"), landing)
    return pd.DataFrame(rows, columns=columns)


def assert_estimates_close(df, expected):
    estimates = {row[:2]: row[2:] for row in collect_rows(df)}
    assert estimates.keys() == expected.keys()
    for key, counts in expected.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_contact_profile_is_close_to_exact_counts(spark, landing, log):
    totals = log.groupby("cp").dni.nunique()
    answer_counts = log.groupby(["cp", "funnel_q"]).dni.nunique()
    expected = {key: (count, totals[key[0]]) for key, count in answer_counts.items()}
    assert_estimates_close(analyses.approx_contact_profile(spark, landing), expected)


def test_approx_rolling_callers_is_close_to_exact_counts(spark, landing, log):
    rows = log.dropna(subset=["dni", "answered_at", "cp"])
    rows = rows[rows.cp.str.strip().str.fullmatch("[0-9]{5}")]
    months = rows.answered_at.dt.tz_localize(None).dt.to_period("M")
    callers = rows.groupby([rows.cp.str.strip().str[:2], months]).dni.agg(set).to_dict()
    expected = {}
    for (province, month), monthly_callers in callers.items():
        rolling_callers = set().union(
            *(callers.get((province, month - lag), ()) for lag in range(12))
        )
        expected[province, month.start_time.date()] = len(monthly_callers), len(
            rolling_callers
        )
    assert_estimates_close(analyses.approx_rolling_callers(spark, landing), expected)


def test_approx_income_summary_is_between_49th_and_51st_percentiles(
    spark, landing, incomes
):
    rows = incomes[incomes.periodo.isin([2019, 2020])].dropna(subset="cp")

    def summarize(rank_fn):
        def value_at_rank(values):
            values = sorted(values.dropna())
            return values[rank_fn(len(values)) - 1] if values else math.nan

        imputed = rows.amount.fillna(
            rows.groupby(["municipios", "periodo"]).amount.transform(value_at_rank)
        )
        imputed = imputed.fillna(value_at_rank(imputed))
        return imputed.groupby([rows.municipios, rows.cp, rows.periodo]).agg(
            value_at_rank
        )

    lower = summarize(lambda n: math.ceil(0.49 * n))
    upper = summarize(lambda n: int(0.51 * n) + 1)
    estimates = collect_rows(analyses.approx_income_summary(spark, landing))
    assert len(estimates) == len(lower)
    assert all(lower[row[:3]] <= row[3] <= upper[row[:3]] for row in estimates)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, landing, incomes
):
    by_year = incomes.dropna(subset=["secciones", "amount"]).groupby("periodo").amount
    quantiles = collect_rows(analyses.approx_income_quantiles(spark, landing))
    assert len(quantiles) == 9 * by_year.ngroups
    for year, percentile, count, income in quantiles:
        amounts = np.sort(by_year.get_group(year))
        ranks = np.flatnonzero(amounts == income) + 1
        assert count == len(amounts)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_association_rules_match_brute_force(spark, landing, log):
    baskets = defaultdict(set)
    for dni, postal_code, answer in (
        log[["dni", "cp", "funnel_q"]].dropna().itertuples(index=False)
    ):
        baskets[dni, postal_code].add(answer)
    support_counts = Counter(
        itemset
        for basket in baskets.values()
        for size in range(1, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = []
    for itemset, count in support_counts.items():
        for consequent in (
            itemset if len(itemset) > 1 and 100 * count >= len(baskets) else ()
        ):
            antecedent = tuple(answer for answer in itemset if answer != consequent)
            confidence = count / support_counts[antecedent]
            lift = confidence * len(baskets) / support_counts[(consequent,)]
            if confidence >= 0.5:
                expected.append(
                    ("+".join(antecedent), consequent, count, confidence, lift)
                )
    assert_rows(analyses.answer_association_rules(spark, landing), expected)
