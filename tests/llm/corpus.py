"""Small synthetic corpora and shared helpers for the corpus operator tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use themselves, plus one that needs quoting.
CLASHING_COLUMNS = """row id doc key size draw count rank number blob content line rest kept copies target
    score spans matches n_words log_weight contaminated component_id removed a.b""".split()


def table(spark, rows, schema_ddl):
    """Create a JVM-backed DataFrame, so repeated reads need no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, rows):
    """Create a DataFrame from texts (with IDs from 0) or from ``(doc_id, text, ...)`` tuples."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return table(
        spark,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df):
    extra_columns = {name: F.lit(name) for name in CLASHING_COLUMNS}
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})


def generate_text(n_words, seed, alphabet="aeinorstlu"):
    """Generate random words. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text, n_changes, seed):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def split_words(text, char_class):
    return re.findall(f"{char_class}+", (text or "").translate(_LOWER))


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def brute_force_components(ids, has_edge):
    """Map each ID to the smallest ID in its connected component by checking every pair."""
    components = {node: {node} for node in ids}
    for a in ids:
        for b in ids:
            if a < b and b not in components[a] and has_edge(a, b):
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
