"""Model tests: evaluation on held-out rows, which must not leak into training."""

from __future__ import annotations

import itertools
import string
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings import schemas
from hustings.analytics.audiences import similar_audience_funders
from hustings.models import (
    affiliation,
    forecast,
    missing_spend,
    segments,
    sentiment,
    topics,
)
from hustings.operators.facts import daily_facts_carried_rates
from hustings.plans.inputs import RULES, Inputs
from hustings.plans.spend import forecast_backtest
from tests.rows import (
    ad,
    utc_time,
    day,
    make_df,
    label,
    poll,
    collect_sorted,
    write_tables,
)

SLOGANS = {"green": "Plant more trees", "labour": "Raise all wages"}


@pytest.fixture(scope="module")
def sample(spark, sample_dirs) -> Inputs:
    return Inputs(spark, str(sample_dirs / "sf0.1"))


def campaign(spark):
    """Return ads and parties for 40 funders with one slogan ad each, plus two unlabelled ads."""
    parties = {ad_id: ("green", "labour", "labour")[ad_id % 3] for ad_id in range(40)}
    ads = [
        ad(
            ad_id,
            funding_entity=f"F{ad_id}",
            creative_body=f"{SLOGANS[party]} in your town",
        )
        for ad_id, party in parties.items()
    ]
    ads += [
        ad(101, funding_entity=""),
        ad(102, creative_link_title="PLANT more trees!"),
    ]
    return make_df(spark, schemas.ADS, ads), parties


def test_party_model_does_not_leak_test_labels_and_scores_unseen_funders(
    spark, warehouse
):
    ads, parties = campaign(spark)
    results = []
    for mislabelled in (False, True):
        rows = [
            label(
                f"F{funder_id}", "snp" if mislabelled and funder_id % 5 == 0 else party
            )
            for funder_id, party in parties.items()
        ]
        labels = make_df(spark, schemas.FUNDER_AFFILIATIONS, rows)
        predicted = affiliation.predict_funder_party(warehouse, ads, labels)
        results.append(
            collect_sorted(predicted, "funding_entity", "predicted_party", "confidence")
        )
        assert warehouse.mark("party_model")["accuracy"] == (0 if mislabelled else 1)
    assert results[0] == results[1]
    assert results[0][0] == ("", "labour", pytest.approx(21 / 32))

    unseen_df = make_df(
        spark, schemas.ADS, [ad(1, funding_entity="New", creative_body="More trees")]
    )
    scored = affiliation.score_funders(
        unseen_df, warehouse.read(affiliation.PARTY_MODEL)
    )
    assert collect_sorted(scored, "predicted") == [("green",)]


def test_predicts_stance_for_unlabelled_ads_unless_training_set_is_empty(
    spark, warehouse
):
    ads, parties = campaign(spark)
    stances = {"green": "remain", "labour": "leave"}
    rows = [
        label(f"F{funder_id}", None, stances[party])
        for funder_id, party in parties.items()
    ]
    columns = ("ad_id", "split", "predicted_stance")
    for label_rows, expected in ((rows, ["leave", "remain"]), ([], [None, None])):
        labels = make_df(spark, schemas.FUNDER_AFFILIATIONS, label_rows)
        predicted = collect_sorted(
            affiliation.predict_ad_stance(warehouse, ads, labels), *columns
        )
        assert predicted[40:] == list(zip([101, 102], ["unlabelled"] * 2, expected))


@pytest.mark.parametrize(
    ("predict", "model"),
    [
        (affiliation.predict_funder_party, "party_model"),
        (affiliation.predict_ad_stance, "stance_model"),
    ],
)
def test_classifiers_beat_baseline_on_held_out_funders(
    sample, warehouse, predict, model
):
    predicted = predict(warehouse, sample.ads, sample.labels)
    assert predicted.where("(confidence BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    metrics = warehouse.mark(model)
    assert metrics["test_funders"] >= 100
    assert metrics["accuracy"] >= metrics["baseline"] + 0.3


def test_topics_align_with_held_out_search_terms(sample, warehouse):
    assignments = topics.creative_topics(warehouse, sample.ads, sample.keywords)
    metrics = warehouse.mark("topics")
    assert metrics["texts"] >= 1000
    assert metrics["purity"] >= 4 * metrics["baseline"]
    topic_words = collect_sorted(assignments.select("topic", "top_words").distinct())
    assert topic_words == collect_sorted(
        warehouse.read(topics.TOPICS), "topic", "top_words"
    )
    assert len(dict(topic_words)) == len(topic_words) <= 20


def test_topics_match_for_identical_tokens_and_skip_texts_without_tokens(
    spark, warehouse
):
    bodies = [
        "Plant trees!",
        "plant 2 TREES",
        "Raise wages",
        "Raise wages",
        "123",
        "",
        None,
    ]
    ads = make_df(
        spark, schemas.ADS, [ad(n, creative_body=body) for n, body in enumerate(bodies)]
    )
    rows = collect_sorted(
        topics.creative_topics(warehouse, ads, make_df(spark, schemas.AD_KEYWORDS))
    )
    assert [row[:2] for row in rows] == [(0, 1), (1, 1), (2, 2)]
    assert rows[0][2] == rows[1][2] != rows[2][2]
    assert sorted(rows[2][3].split()) == ["raise", "wages"]


def test_topics_are_separated_by_rare_terms_in_large_vocabulary(spark, warehouse):
    vocabulary = map("".join, itertools.product(string.ascii_lowercase, repeat=3))
    boilerplate = " ".join(itertools.islice(vocabulary, 9_000))
    issues = ["plant more trees", "raise fair wages"]
    rows = [
        ad(n, creative_body=f"{boilerplate} {issues[n % 2]} {n}") for n in range(12)
    ]
    ads = make_df(spark, schemas.ADS, rows)
    keywords = make_df(spark, schemas.AD_KEYWORDS)
    result = collect_sorted(
        topics.creative_topics(warehouse, ads, keywords), "first_ad_id", "top_words"
    )
    assert [set(words.split()[:3]) for _, words in result] == [
        set(i.split()) for i in issues
    ] * 6


def test_segmentation_and_similarity_support_thousands_of_demographic_groups(
    spark, warehouse
):
    shares = [
        {"ad_id": n, "age": str(age), "gender": "ab"[n % 2], "percentage": 0.5}
        for n in range(4)
        for age in range(1_500)
    ]
    rows = [ad(n, funding_entity=str(n), impressions_lower=1) for n in range(4)]
    tables = make_df(spark, schemas.ADS, rows), make_df(
        spark, schemas.AD_DEMOGRAPHICS, shares
    )
    segment_by_ad = dict(
        collect_sorted(
            segments.audience_segments(warehouse, *tables), "ad_id", "segment"
        )
    )
    assert segment_by_ad[0] == segment_by_ad[2] != segment_by_ad[1] == segment_by_ad[3]
    neighbours = collect_sorted(
        similar_audience_funders(*tables, count=1), "funding_entity", "neighbour"
    )
    assert neighbours == [("0", "2"), ("1", "3"), ("2", "0"), ("3", "1")]


def test_spend_imputation_learns_per_currency_scale_at_high_cardinality(
    spark, warehouse
):
    rows = [
        ad(n, currency=f"C{n % 301}", spend_upper=10 ** (n % 301 % 5))
        for n in range(903)
    ]
    missing_spend.impute_missing_spend(warehouse, make_df(spark, schemas.ADS, rows))
    assert warehouse.mark("spend_estimates")["error"] < 0.01


def test_segments_have_low_variance_and_report_distance_to_centroid(
    spark, awkward_dir, warehouse
):
    inputs = Inputs(spark, awkward_dir)
    shares = inputs.demographics.join(inputs.ads.selectExpr("id AS ad_id"), "ad_id")
    profiles = shares.where("percentage > 0").toPandas()
    profiles = profiles.pivot_table(
        "percentage", "ad_id", ["age", "gender"], "sum", fill_value=0
    )
    profiles = profiles.div(profiles.sum(axis=1), axis=0)

    result = segments.audience_segments(
        warehouse, inputs.ads, inputs.demographics
    ).toPandas()
    result = result.set_index("ad_id").sort_index()
    assert list(result.index) == list(profiles.index)
    centroids = profiles.groupby(result["segment"]).transform("mean")
    distances = np.linalg.norm(profiles - centroids, axis=1)
    np.testing.assert_allclose(result["distance"], distances, atol=1e-9)
    assert (result["distance"] ** 2).sum() < 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    sizes = collect_sorted(
        warehouse.read(segments.AUDIENCE_SEGMENTS), "segment", "ad_count"
    )
    assert dict(sizes) == result["segment"].value_counts().to_dict()


def test_identical_audiences_form_one_segment(spark, warehouse):
    shares = [
        {"ad_id": ad_id, "age": "65+", "gender": "male", "percentage": share}
        for ad_id, share in [(1, 0.2), (1, 0.2), (2, 1.0), (3, 0.0), (9, 1.0)]
    ]
    ads = make_df(spark, schemas.ADS, map(ad, (1, 2, 3)))
    demographics = make_df(spark, schemas.AD_DEMOGRAPHICS, shares)
    result = segments.audience_segments(warehouse, ads, demographics)
    assert collect_sorted(result) == [(1, None, 0, 0.0), (2, None, 0, 0.0)]


def test_spend_imputation_beats_constant_baseline_without_leakage(sample, warehouse):
    estimates = missing_spend.impute_missing_spend(warehouse, sample.ads)
    metrics = warehouse.mark("spend_estimates")
    assert metrics["error"] <= 0.7 * metrics["baseline"]

    masked_ads = sample.ads.withColumn(
        "spend_upper", F.expr("IF(id % 5 = 0, 7, spend_upper)")
    )
    masked_estimates = missing_spend.impute_missing_spend(warehouse, masked_ads)
    before, after = (
        dict(collect_sorted(df, "ad_id", "predicted_spend"))
        for df in (estimates, masked_estimates)
    )
    assert before == pytest.approx(after)


def test_spend_estimates_are_finite_with_single_training_row(spark, warehouse):
    rows = [
        ad(1, spend_lower=99),
        ad(2, None, currency=None, spend_lower=-5),
        ad(3, "09-09", "09-01", impressions_lower=-1),
        ad(5, impressions_upper=2**63 - 1, spend_upper=0),
    ]
    estimates = missing_spend.impute_missing_spend(
        warehouse, make_df(spark, schemas.ADS, rows)
    )
    _, _, splits, amounts = zip(*collect_sorted(estimates))
    assert splits == ("train", "missing", "missing", "test")
    assert amounts == pytest.approx([99] * 4)


def test_forecast_beats_naive_baseline_on_held_out_week(sample):
    facts = daily_facts_carried_rates(*sample.report_inputs(), RULES)
    predicted = forecast.forecast_funder_spend(facts, day("11-20"))
    errors = forecast.forecast_error(predicted, facts).toPandas()
    assert len(errors) == 7
    assert errors["error"].mean() < errors["baseline_error"].mean()


def test_forecast_extrapolates_constant_spend_and_ignores_future_facts(spark):
    origin = day("11-20")
    rows = [("Steady", origin - timedelta(days=lag), None, 50.0) for lag in range(90)]
    rows += [("Gone", day("08-25"), None, 9.0), ("Blank", origin, None, None)]
    rows += [("Steady", day("11-21"), None, 1e6), (None, origin, None, 5.0)]
    key_schema = "funding_entity string, delivery_day date, affiliation_party string"
    facts = spark.createDataFrame(rows, f"{key_schema}, spend_gbp_mid double")
    predicted = forecast.forecast_funder_spend(facts, origin)
    by_funder = defaultdict(list)
    for funder, amount in collect_sorted(predicted, "funding_entity", "forecast_spend"):
        by_funder[funder].append(amount)
    # The funder that stopped three months ago is also in the training data, with very low weight.
    assert [49.98 < amount < 49.999 for amount in by_funder.pop("Steady")] == [True] * 7
    assert by_funder == {"Gone": [0] * 7, "Blank": [0] * 7}


def test_backtest_has_no_look_ahead_bias(spark, tmp_path):
    initial = ad(1, "11-01", "12-30", funding_entity="A", spend_upper=33_000)
    updates = [
        initial
        | {
            "batch_id": 2,
            "capture_date_time": utc_time("12-04"),
            "spend_upper": 999_000,
        },
        initial
        | {"batch_id": 3, "active": False, "became_inactive": utc_time("12-01")},
    ]
    current = {
        schemas.ADS: [initial | {"spend_upper": 84_000}],
        schemas.POLL_BATCHES: [poll(3)],
    }
    data_dir = write_tables(
        tmp_path, current | {schemas.PUBLISHED_ADS: [initial, *updates]}
    )
    errors = [row["error"] for row in forecast_backtest(spark, data_dir).collect()]
    assert errors == pytest.approx([84_000 / 42 - 33_000 / 33] * 7)


def test_sentiment_counts_lexicon_words_and_handles_negation(spark):
    expected = {
        "GOOD news: better, safer buses!": (3, 0, 0.75),
        "A shameful crisis, but hope remains": (1, 2, -0.25),
        "This isn’t very fair": (0, 1, -0.5),
        "No. Good things take time": (1, 0, 0.5),
        "bus " * 30_000 + "chaos": (0, 1, -0.5),
        "They betrayed us, destroyed jobs and lied. Failures!": (0, 4, -0.8),
        "Protecting and improving schools helps": (3, 0, 0.75),
        "Scrapped, lying, cruelly; happier, reliably winning": (3, 3, 0),
        "": (0, 0, None),
        None: (0, 0, None),
    }
    ads = make_df(
        spark,
        schemas.ADS,
        [ad(n, creative_body=body) for n, body in enumerate(expected)],
    )
    columns = ("creative_body", "positive_words", "negative_words", "sentiment")
    assert {
        row[0]: row[1:] for row in collect_sorted(sentiment.ad_sentiment(ads), *columns)
    } == expected


def test_sentiment_beats_always_positive_baseline_on_human_labels(
    spark, sample, sample_dirs
):
    ratings = spark.read.parquet(str(sample_dirs / "sf0.1" / "tone_labels.parquet"))
    vote = "CASE lower(trim(tone)) WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END"
    labels = ratings.groupBy(F.col("ad_id").alias("id")).agg(
        F.expr(f"sign(sum({vote})) AS tone")
    )
    joined = sentiment.ad_sentiment(sample.ads).join(labels.where("tone != 0"), "id")
    metrics = joined.selectExpr(
        "avg(int(sign(sentiment) <=> tone))", "avg(int(tone = 1))"
    )
    accuracy, baseline_accuracy = metrics.first()
    assert accuracy > baseline_accuracy + 0.15


def test_party_sentiment_is_compared_within_each_week(spark):
    rows = [
        ad(
            1,
            "09-02",
            funding_entity="A",
            creative_link_title="good",
            impressions_lower=300,
        ),
        ad(
            5, "09-02", funding_entity="A", creative_body="buses", impressions_lower=900
        ),
        ad(2, "09-08", funding_entity="A", creative_body="bad", impressions_upper=100),
        ad(3, "09-03", creative_body="bad bad bad"),
        ad(4, None, funding_entity="A", creative_body="good"),
    ]
    labels = make_df(spark, schemas.FUNDER_AFFILIATIONS, [label("A", "green")] * 2)
    assert collect_sorted(
        sentiment.weekly_party_sentiment(make_df(spark, schemas.ADS, rows), labels)
    ) == [
        (day("09-02"), None, 1, 0, 0, 1, -0.75, None, -0.5),
        (day("09-02"), "green", 2, 1, 1, 1, 0, 0.25, 0.25),
    ]
