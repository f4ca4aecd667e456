"""Pseudonymise personal data (PII) with surrogate values, using only Spark SQL functions.

Each distinct entity in the corpus gets one surrogate, derived from a secret key, so its mentions stay consistent
across documents. A surrogate is accepted only if it collides with neither another entity's surrogate nor a real value
in the corpus; on a collision, the entity retries. Surrogates get longer only when a format's values are exhausted.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lanecast.llm.corpus import DOCUMENTS, document_key, prevent_inlining, materialise
from lanecast.llm.entities import (
    classify_mention,
    generate_surrogate,
    build_mention_pattern,
    substitute_given_name,
    format_like_mention,
    normalise_mention,
)

SECRET_CONF_KEY = "spark.lanecast.surrogates.secret"
# For demo runs only: anyone who knows the key can test guesses about the real values.
DEMO_SECRET = "lanecast-trial"

_DRAWS_PER_ROUND = 4
_DRAWS_PER_LENGTH = 12
_ENTITY_KEY_COLUMNS = ["kind", "value"]


def assign_surrogates(mentions: DataFrame, secret_key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that differs from its own value.

    Given names are permuted within fixed lists, so their surrogates can equal another person's real name. No other
    surrogate equals a real value.
    """
    kind = col("kind")
    value = col("value")
    draw = col("draw")
    mapping = materialise(
        mentions.select(*_ENTITY_KEY_COLUMNS)
        .distinct()
        .withColumn("surrogate", substitute_given_name(value, secret_key))
    )
    for first_draw in count(0, _DRAWS_PER_ROUND):
        unassigned = mapping.filter(col("surrogate").isNull())
        if unassigned.isEmpty():
            return mapping
        used_values = mapping.select(
            explode(array_compact(array("value", "surrogate"))).alias("proposal")
        )
        accepted = (
            unassigned.withColumn(
                "draw",
                explode(lit(list(range(first_draw, first_draw + _DRAWS_PER_ROUND)))),
            )
            .withColumn(
                "seed",
                prevent_inlining(
                    sha2(concat_ws("\n", lit(secret_key), kind, value, draw), 256)
                ),
            )
            .withColumn(
                "proposal",
                prevent_inlining(
                    generate_surrogate(
                        value, kind, col("seed"), (draw / _DRAWS_PER_LENGTH).cast("int")
                    )
                ),
            )
            .groupBy("proposal")
            .agg(F.min(struct("draw", *_ENTITY_KEY_COLUMNS)).alias("claim"))
            .join(used_values, "proposal", "left_anti")
            .groupBy("claim.kind", "claim.value")
            .agg(min_by("proposal", "claim.draw").alias("won"))
        )
        surrogate = coalesce("surrogate", "won").alias("surrogate")
        mapping = materialise(
            mapping.join(accepted, _ENTITY_KEY_COLUMNS, "left").select(
                *_ENTITY_KEY_COLUMNS, surrogate
            )
        )


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text``, ``n_replaced`` and the ordered ``replacements`` for each row.

    Replaces email and IPv4 addresses, phone, card and social security numbers, listed given names, and surnames that
    follow such a name or a title. The real values never appear in the result, but they do appear in the tables staged
    in the shared directory, and the secret key appears in query plans.

    Null texts and texts without mentions are unchanged. Null ids and duplicate rows are treated like any other row,
    extra columns are ignored, and empty input gives empty output. When entities draw the same surrogate, it goes to
    the one with the fewest draws, with ties broken by the smallest (``kind``, ``value``).
    """
    text = col("text")
    mention = col("mention")
    kind = col("kind")
    texts = docs.select(document_key(docs).alias("key"), "text")
    mentions = materialise(
        texts.select(
            "key",
            posexplode(regexp_extract_all(text, build_mention_pattern(text), 0)).alias(
                "at", "mention"
            ),
        )
        .withColumn("kind", classify_mention(mention))
        .withColumn("value", normalise_mention(mention, kind))
    )
    replacement = struct(
        "at",
        "kind",
        format_like_mention(mention, kind, col("surrogate")).alias("surrogate"),
    )
    replacements_by_doc = (
        mentions.join(assign_surrogates(mentions, secret_key), _ENTITY_KEY_COLUMNS)
        .select("key", replacement.alias("replacement"))
        .groupBy("key")
        .agg(sort_array(collect_set("replacement")).alias("found"))
    )
    segments = split(text, build_mention_pattern(text))
    rewritten = array_join(
        zip_with(
            segments,
            "found.surrogate",
            lambda segment, surrogate: concat_ws("", segment, surrogate),
        ),
        "",
    )
    replacements = transform(coalesce("found", array()), lambda x: x.dropFields("at"))
    # Avoid a broadcast join: the replacements grow with the corpus and decompress to many times their stored size.
    return texts.join(
        materialise(replacements_by_doc).hint("merge"), "key", "left"
    ).select(
        "key.doc_id",
        when(col("found").isNull(), text).otherwise(rewritten).alias("text"),
        size(replacements).cast("long").alias("n_replaced"),
        replacements.alias("replacements"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise each document using the secret key in ``spark.lanecast.surrogates.secret``."""
    return replace_personal_data(
        DOCUMENTS.read(spark, data_dir), spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)
    )
