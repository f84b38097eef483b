import numpy as np

from riskloom.operators import features
from riskloom.sources.transactions import load_transactions


def test_segment_profile_flags_one_riskiest_segment(spark, sf_small):
    from riskloom.plans import catalog

    prof = catalog.segment_profile(spark, sf_small).toPandas()
    assert len(prof) == 3 and prof.is_riskiest.sum() == 1
    top = prof.sort_values(["RiskScore", "Cluster"], ascending=[False, True]).iloc[0]
    assert bool(top.is_riskiest)
    tx = load_transactions(spark, f"{sf_small}/transactions.parquet")
    assert prof.CustomerCount.sum() == features.rfm(tx).where("Recency IS NOT NULL").count()
