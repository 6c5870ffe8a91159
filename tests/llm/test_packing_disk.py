import random

from shortlist.llm import bm25
from shortlist.llm.packing import PackingSettings, pack_related_documents
from tests.llm.corpus import make_df, prose, make_vocabulary


def test_tiles_are_searched_in_stripes_and_shuffled_once(spark, monkeypatch):
    rng = random.Random(0)
    words = make_vocabulary(200)
    stripe_plans = []
    original_stripe = bm25.ShardedIndex._stripe
    docs_df = make_df(
        spark,
        [(doc_id, prose(rng, words, rng.randrange(2, 30))) for doc_id in range(150)],
    )
    settings = PackingSettings(window=128, waves=1, last_rounds=1, shard_bytes=1000)
    monkeypatch.setattr(bm25, "_TILES_PER_CORE", 1000)
    single_stripe_rows = sorted(
        pack_related_documents(docs_df, settings=settings).collect()
    )

    def spy_stripe(index, stripe, *args):
        result_df = original_stripe(index, stripe, *args)
        stripe_plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        return result_df

    monkeypatch.setattr(bm25, "_TILES_PER_CORE", 1)
    monkeypatch.setattr(bm25.ShardedIndex, "_stripe", spy_stripe)
    assert (
        sorted(pack_related_documents(docs_df, settings=settings).collect())
        == single_stripe_rows
    )
    assert len(stripe_plans) > 1 and all(
        plan.count("Exchange ") == 2 for plan in stripe_plans
    )
