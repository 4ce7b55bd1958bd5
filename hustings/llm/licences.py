"""Find licence notices with a positional index of their rarest words, using only Spark SQL.

Each template is indexed by its words that are rarest in the corpus. A document's occurrences of
these words are looked up in the index, and each posting votes for the start position it implies
for its template. Postings that agree on a position form a candidate, which is accepted if the
template's key phrases are also present. Texts are never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.licence_templates import TEMPLATES, Template
from hustings.llm.placement import fingerprint
from hustings.llm.words import tokenize_text, tokenize_column

RARE_WORDS = 16
MAX_KEY_PHRASES = 16
# The index is broadcast, with at most RARE_WORDS + MAX_KEY_PHRASES postings per template.
MAX_TEMPLATES = 10_000

_DOCUMENT = ("doc_id", "fingerprint", "n_words")


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    max_drift: int = 12,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and template ``matches``, in text order.

    A match has the template's implied ``start`` (a 0-based word offset), the ``template``, its
    ``label`` and a ``score``. Each occurrence of a template's first key phrase is a match if the
    other key phrases, and a fraction of at least ``min_score`` of its rare words, are within
    ``max_drift`` words of their expected positions. The score is that fraction, weighted by
    inverse document frequency. This tolerates inserted names and years and some changed words.

    Pass ``idf``, the :func:`inverse_frequencies` of an earlier corpus, to scan the texts once
    instead of twice. A document's matches are then independent of the other input documents.

    Null and empty texts have no words and no matches. Rows are deduplicated on ``doc_id`` and
    ``text``, a null id is treated like any other id, and other columns are ignored. Texts of any
    length are scanned in full, all templates that match at a position are returned, and an empty
    input yields no rows.
    """
    if not 0 < len(templates) <= MAX_TEMPLATES:
        raise ValueError(f"give between 1 and {MAX_TEMPLATES} templates")
    if idf is None:
        idf = inverse_frequencies(documents, templates)
    if missing := sorted(
        word for word in _vocabulary(templates) if not idf.get(word, 0) > 0
    ):
        raise ValueError(
            f"{len(missing)} template words have no weight, such as {missing[0]!r}"
        )
    rare_words = [
        _rarest_word_positions(_tokenize(template.text), idf) for template in templates
    ]
    postings = [
        posting
        for template_id, template in enumerate(templates)
        for posting in _build_postings(
            template_id, template, list(rare_words[template_id]), idf
        )
    ]
    template_rows = [
        {
            "number": template_id,
            "template": template.name,
            "label": template.label,
            "required": (1 << len(template.key_phrases or [template.text])) - 1,
            "weights": list(rare_words[template_id].values()),
        }
        for template_id, template in enumerate(templates)
    ]
    template_lookup = _broadcast_literal_table(
        documents,
        template_rows,
        "number int, template string, label string, required int, weights array<double>",
    )
    drift_window = (
        Window.partitionBy(*_DOCUMENT, "number")
        .orderBy("start")
        .rangeBetween(-max_drift, max_drift)
    )
    sum_sql = "aggregate({}, 0D, (sum, weight) -> sum + weight)".format
    matched_weights = (
        "transform(weights, (weight, i) -> weight * bit_get(words_nearby, i))"
    )
    candidates = (
        _aggregate_votes(documents, postings)
        .withColumn("words_nearby", F.bit_or("words").over(drift_window))
        .withColumn("phrases_nearby", F.bit_or("phrases").over(drift_window))
        .join(template_lookup, "number", "left")
        .withColumn(
            "score", F.expr(f"{sum_sql(matched_weights)} / {sum_sql('weights')}")
        )
    )
    is_match = F.expr("phrases & 1 = 1 AND phrases_nearby = required") & (
        F.col("score") >= min_score
    )
    match = F.when(is_match, F.struct("start", "template", "label", "score"))
    matches = F.sort_array(F.collect_list(match)).alias("matches")
    return candidates.groupBy(*_DOCUMENT).agg(matches).drop("fingerprint")


def inverse_frequencies(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the IDF of each template word. An empty-string sentinel counts the documents."""
    vocabulary = _vocabulary(templates)
    matched_words = F.array_intersect(
        tokenize_column(F.col("text")), F.split(F.lit(" ".join(vocabulary)), " ")
    )
    occurrences = documents.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    return {
        word: math.log((counts.get("", 0) + 2) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _tokenize(text: str) -> list[str]:
    return [word.decode() for word in tokenize_text(text.encode())]


def _vocabulary(templates: Sequence[Template]) -> set[str]:
    return {word for template in templates for word in _tokenize(template.text)}


def _rarest_word_positions(
    words: Sequence[str], idf: Mapping[str, float]
) -> dict[int, float]:
    """Map position to IDF for the rarer half of ``words``, capped at ``RARE_WORDS`` entries."""
    ranked = sorted(
        range(len(words)), key=lambda pos: (-idf[words[pos]], -len(words[pos]))
    )
    return {
        pos: idf[words[pos]] for pos in ranked[: min(RARE_WORDS, (len(words) + 1) // 2)]
    }


def _build_postings(
    template_id: int,
    template: Template,
    rare_positions: Sequence[int],
    idf: Mapping[str, float],
) -> Iterator[dict]:
    """Yield one posting per rare word, and one for the rarest word of each key phrase."""
    words = _tokenize(template.text)
    for bit, pos in enumerate(rare_positions):
        yield {
            "word": words[pos],
            "number": template_id,
            "place": pos,
            "word_bit": 1 << bit,
        }
    if len(template.key_phrases) > MAX_KEY_PHRASES:
        raise ValueError(f"{template.name} has more than {MAX_KEY_PHRASES} key phrases")
    for bit, phrase_text in enumerate(template.key_phrases or [template.text]):
        phrase = _tokenize(phrase_text)
        starts = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ValueError(
                f"{template.name} does not hold its key phrase {phrase_text!r}"
            )
        anchor_offset = next(iter(_rarest_word_positions(phrase, idf)))
        yield {
            "word": phrase[anchor_offset],
            "number": template_id,
            "place": starts[0] + anchor_offset,
            "phrase": phrase,
            "lead": anchor_offset,
            "phrase_bit": 1 << bit,
        }


def _aggregate_votes(documents: DataFrame, postings: Sequence[dict]) -> DataFrame:
    """Build bitmasks of the matched rare words and key phrases per document, template and start.

    A document without any rare word keeps one row, with a null template.
    """
    index = _broadcast_literal_table(
        documents,
        postings,
        "word string, number int, place int, word_bit int, "
        "phrase array<string>, lead int, phrase_bit int",
    )
    indexed_words = sorted({posting["word"] for posting in postings})
    radius = max(len(posting.get("phrase", ())) for posting in postings) - 1
    positions = F.array_compact(
        F.transform("all", lambda word, pos: F.when(word.isin(indexed_words), pos))
    )
    # Keep only as much context around each occurrence as is needed to check a key phrase.
    occurrences = F.transform(
        positions,
        lambda pos: F.struct(
            pos.alias("at"),
            F.get("all", pos).alias("word"),
            F.slice(
                "all", F.greatest(pos - radius, F.lit(0)) + 1, 2 * radius + 1
            ).alias("around"),
        ),
    )
    matched_phrase_bit = (
        f"IF(at >= lead AND slice(around, least(at, {radius}) - lead + 1, size(phrase)) = phrase, "
        "phrase_bit, 0)"
    )
    return (
        documents.select(
            "doc_id", fingerprint(), tokenize_column(F.col("text")).alias("all")
        )
        .withColumn("n_words", F.size("all").cast("long"))
        .select(*_DOCUMENT, F.inline_outer(occurrences))
        .join(index, "word", "left")
        .groupBy(*_DOCUMENT, "number", F.expr("CAST(at - place AS BIGINT) AS start"))
        .agg(
            F.expr("bit_or(coalesce(word_bit, 0)) AS words"),
            F.expr(f"bit_or({matched_phrase_bit}) AS phrases"),
        )
    )


def _broadcast_literal_table(
    df: DataFrame, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Build a broadcast table with ``rows`` embedded in the plan, so that no task runs Python."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return F.broadcast(
        df.sparkSession.range(1, numPartitions=1).select(F.inline(parsed))
    )
