"""Small synthetic corpora and pure-Python reference implementations of shared operator logic."""

import random
import re
from itertools import combinations, product

import pyarrow as pa
import pyarrow.parquet as pq

from lanecast.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from lanecast.session import create_small_dataframe

VOCABULARY = [
    "".join(letters) for letters in product("bdklmnrst", "aeiou", "lmnrs", "aéo")
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "carried",
    "count",
    "document",
    "findings",
    "first_place",
    "is_toxic",
    "is_trusted",
    "kept",
    "key",
    "label",
    "n_tokens",
    "n_words",
    "new_text",
    "place",
    "score",
    "signature",
    "words",
    "`a.b`",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "ÄÖ ß İ 日本語\u00a0😀\x00 x\x1cy\u2028z",
    "a\r\nb\x0b\x0cc",
]

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def prose(seed, n_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def mutate_words(text, seed, n_changes):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"changed{rng.randrange(10**9)}"
    return " ".join(words)


def with_edge_case_rows(texts):
    """Return (doc_id, text) rows for the texts, followed by edge cases, a duplicate row, a reused id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, prose("reused id", 60)), (None, prose("null id", 60))]


def documents(spark, rows):
    """Build a three-partition DataFrame from (doc_id, text) rows, adding columns that collide with internal names."""
    extra_columns_ddl = ", ".join(f"{name} string" for name in CONFLICTING_COLUMN_NAMES)
    records = (
        {"doc_id": doc_id, "text": text}
        | {name.strip("`"): name for name in CONFLICTING_COLUMN_NAMES}
        for doc_id, text in rows
    )
    return create_small_dataframe(
        spark, records, f"doc_id bigint, text string, {extra_columns_ddl}"
    ).repartition(3)


def write_corpus(data_dir, **rows_by_table):
    """Write the corpus tables from tuples. Missing trailing values are null, and omitted tables are empty."""
    for table in (DOCUMENTS, LABELS, PAGES, BENCHMARK):
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
        )
        records = [
            dict(zip(table.columns, row)) for row in rows_by_table.get(table.name, [])
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), table.path(data_dir))
    return str(data_dir)


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def tokenize_lowercase(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def shingle_set(text, width):
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def find_connected_components(n_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def jaccard_components(sets, threshold_percent=80):
    pairs = combinations([index for index, shingles in enumerate(sets) if shingles], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    )
    return find_connected_components(len(sets), edges)


def assert_jvm_only_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
