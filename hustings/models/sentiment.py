"""Lexicon-based sentiment scoring for ad text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import to_day, week_start
from hustings.functions.parsing import evaluated_once
from hustings.functions.ranges import best_estimate
from hustings.operators.funders import attach_affiliations, resolve_affiliations
from hustings.schemas import CREATIVE

# Base forms of positive and negative English words that are common in campaigns.
_POSITIVE = {
    "verbs": """
        achieve benefit boost care celebrate champion defend deliver deserve enjoy grow help hope
        improve inspire invest love modernise prosper protect rebuild renew rescue restore secure
        strengthen succeed support thank thrive trust unite welcome win
    """,
    "nouns": """
        achievement confidence fairness freedom growth happiness honesty improvement investment
        opportunity pride progress prosperity protection safety strength success unity
    """,
    "adjectives": """
        affordable bright brilliant confident decent excellent fair fantastic generous great happy
        healthy helpful honest hopeful modern positive prosperous proud reliable safe strong
        successful wonderful
    """,
    "others": "best better good grew grown lasting rebuilt together won",
}
_NEGATIVE = {
    "verbs": """
        abandon attack betray blame cheat crumble cut damage decline delay destroy dismantle fail
        fear harm hate hurt ignore lie lose neglect risk ruin scrap slash squeeze suffer threaten
        warn waste weaken wreck
    """,
    "nouns": """
        anger betrayal corruption danger destruction disaster disgrace failure liar loss mess
        poverty scandal shame threat warning weakness
    """,
    "adjectives": """
        angry awful chaotic corrupt costly cruel dangerous disastrous disgraceful dishonest dismal
        hopeless reckless shabby shameful terrible unfair unsafe weak wrong
    """,
    "others": "afraid bad badly broken chaos crises crisis lost worse worst",
}
_NEGATIONS = (
    "cannot can't didn't doesn't don't isn't never no nobody not nothing without won't"
)

# Matches words, including contractions, and clause delimiters.
_TOKEN_PATTERN = r"\p{L}+(?:'\p{L}+)?|[.,;:!?\n]"
_CLAUSE_DELIMITERS = tuple(".,;:!?\n")

# A negation flips the polarity of up to this many following words in the same clause.
NEGATION_WINDOW = 2


def _add_suffix(word: str, suffix: str) -> str:
    """Append ``suffix`` to ``word`` using regular English spelling rules."""
    if suffix == "ly":
        return re.sub("le$", "", word) + "ly" if word[-1] != "y" else word[:-1] + "ily"
    if re.search("[^aeiou]y$", word) and suffix != "ing":
        return word[:-1] + ("ies" if suffix == "s" else "i" + suffix)
    if suffix == "s":
        return word + ("es" if re.search("(s|sh|ch)$", word) else "s")
    if word.endswith("ie") and suffix == "ing":
        return word[:-2] + "ying"
    if re.fullmatch("[^aeiou]+[aeiou][^aeiouwxy]", word):
        return word + word[-1] + suffix
    return word.removesuffix("e") + suffix


def word_forms(verbs: str, nouns: str, adjectives: str, others: str) -> Iterator[str]:
    """Yield each whitespace-separated word and the regular forms for its part of speech."""
    suffix_rules = (
        (verbs, "s ed ing"),
        (nouns, "s"),
        (adjectives, "er est ly"),
        (others, ""),
    )
    for words, suffixes in suffix_rules:
        for word in words.split():
            yield from (
                word,
                *(_add_suffix(word, suffix) for suffix in suffixes.split()),
            )


@dataclass(frozen=True)
class Lexicon:
    """A sentiment lexicon of lowercase positive, negative and negation words."""

    positive: tuple[str, ...] = tuple(word_forms(**_POSITIVE))
    negative: tuple[str, ...] = tuple(word_forms(**_NEGATIVE))
    negations: tuple[str, ...] = tuple(_NEGATIONS.split())


ENGLISH = Lexicon()


def ad_sentiment(ads: DataFrame, lexicon: Lexicon = ENGLISH) -> DataFrame:
    """Add ``positive_words``, ``negative_words`` and a ``sentiment`` between -1 and 1 to ads.

    All four text columns are scored, without a shuffle. The score is
    ``(positive - negative) / (positive + negative + 1)``, smoothed so that a single word cannot
    produce an extreme score. It is 0 for an evenly mixed ad, and null if no sentiment word matches.
    """
    normalized = F.translate(F.lower(F.concat_ws("\n", *CREATIVE)), "’", "'")
    tokens = F.regexp_extract_all(normalized, F.lit(_TOKEN_PATTERN), 0)
    polarities = F.transform(
        "tokens", lambda token, index: _token_polarity(token, index, lexicon)
    )
    return (
        ads.withColumn("tokens", evaluated_once(tokens))
        .withColumn("tones", evaluated_once(F.array_compact(polarities)))
        .selectExpr(
            "* EXCEPT (tokens, tones)",
            "size(array_remove(tones, -1)) AS positive_words",
            "size(array_remove(tones, 1)) AS negative_words",
            "(positive_words - negative_words) / (nullif(size(tones), 0) + 1) AS sentiment",
        )
    )


def weekly_party_sentiment(
    ads: DataFrame, labels: DataFrame, lexicon: Lexicon = ENGLISH
) -> DataFrame:
    """Aggregate sentiment by party and ad start week, with the difference from the weekly mean.

    Ads without a score are counted separately as ``unscored_ads`` and excluded from all means.
    """
    scored = ad_sentiment(ads.filter("delivery_start_time IS NOT NULL"), lexicon)
    weight = F.when(
        F.isnotnull("sentiment"), F.greatest(best_estimate("impressions"), F.lit(0))
    )
    weekly = (
        attach_affiliations(scored, resolve_affiliations(labels))
        .groupBy(
            week_start(to_day("delivery_start_time")).alias("week_start"),
            "affiliation_party",
        )
        .agg(
            F.count("sentiment").alias("ad_count"),
            F.expr("count_if(sentiment IS NULL) AS unscored_ads"),
            F.expr("count_if(sentiment > 0) AS positive_ads"),
            F.expr("count_if(sentiment < 0) AS negative_ads"),
            F.avg("sentiment").alias("mean_sentiment"),
            F.try_divide(F.sum(weight * F.col("sentiment")), F.sum(weight)).alias(
                "seen_sentiment"
            ),
        )
    )
    week_window = "OVER (PARTITION BY week_start)"
    week_mean = (
        f"sum(mean_sentiment * ad_count) {week_window} / sum(ad_count) {week_window}"
    )
    return weekly.withColumn("gap_to_week", F.expr(f"mean_sentiment - {week_mean}"))


def _token_polarity(token: Column, index: Column, lexicon: Lexicon) -> Column:
    """Return the polarity (1 or -1) of ``tokens[index]`` after negation, or null if neutral."""
    sign = F.lit(1)
    for distance in range(NEGATION_WINDOW, 0, -1):
        preceding_token = F.get("tokens", index - distance)
        sign = (
            F.when(preceding_token.isin(*lexicon.negations), -1)
            .when(preceding_token.isin(*_CLAUSE_DELIMITERS), 1)
            .otherwise(sign)
        )
    return F.when(token.isin(*lexicon.positive), sign).when(
        token.isin(*lexicon.negative), -sign
    )
