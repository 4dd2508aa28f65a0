"""The construct-level queries against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from forumlens import blocks
from forumlens.sources.tables import ForumTables
from oracle import assert_matches, duck

FUNCTION_OF = {"canonical_tags": "canonical_tags_query"}
PAIRS = sorted((name[:-4].lower(), getattr(blocks, name)) for name in dir(blocks)
               if name.endswith("_SQL") and not name.startswith("_"))
ORDERED = {"sort_by_alias", "sort_multi_key", "sort_hidden_key", "top_k", "bottom_k"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("key,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_block_matches_reference_sql(spark, folder, key, sql):
    root = data_dir(folder)
    fn = getattr(blocks, FUNCTION_OF.get(key, key))
    assert_matches(fn(spark, root), duck(root), sql, ordered=key in ORDERED)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    got = blocks.approx_quantiles(spark, sf001).first()[0]
    lengths = [r[0] for r in ForumTables(spark, sf001).questions
               .where("creation_date between '2022-01-01' and '2022-12-31'")
               .select(F.char_length("body")).collect() if r[0] is not None]
    n = len(lengths)
    for p, v in zip((0.10, 0.50, 0.90), got):
        assert v in lengths
        assert sum(x < v for x in lengths) / n <= p + 0.01
        assert sum(x <= v for x in lengths) / n >= p - 0.01
