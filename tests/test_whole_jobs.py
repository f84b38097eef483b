import tempfile

from riskloom.plans import jobs, reports
from riskloom.schema import MODEL_FEATURES
from riskloom.sources.tables import read_table
from riskloom.sources.transactions import load_transactions, read_transactions
from riskloom.sql_statements import sql_text
from tests.oracle import assert_same


def test_final_dataset_has_features_rfm_and_one_flagged_segment(spark, odd_dir):
    out_dir = tempfile.mkdtemp(prefix="riskloom-final-")
    out = jobs.build_final_dataset(spark, f"{odd_dir}/transactions.parquet", out_dir, starts=3)
    assert out.columns == ["CustomerId", *MODEL_FEATURES, "Cluster", "is_high_risk"]
    assert_same(out.drop("Cluster", "is_high_risk"), sql_text("least_engaged_customers"), odd_dir, keys=["CustomerId"])
    pdf = out.toPandas()
    assert pdf[pdf.is_high_risk == 1].Cluster.nunique() == 1
    assert pdf[pdf.Recency.isna()].is_high_risk.isna().all()
    assert set(pdf.Cluster.dropna().unique()) <= {0, 1, 2}


def test_eda_report_writes_every_section(spark, sf_small):
    out_dir = tempfile.mkdtemp(prefix="riskloom-eda-")
    raw = read_transactions(spark, f"{sf_small}/transactions.parquet")
    tx = load_transactions(spark, f"{sf_small}/transactions.parquet")
    index = {r.section: r for r in reports.eda_report(raw, tx, read_table(spark, sf_small, "column_dictionary"), out_dir).collect()}
    assert len(index) == 19
    assert index["table_overview"].rows == 16 and index["preview"].rows == 5
    assert index["correlation_matrix"].rows == 25 and index["amount_histogram"].rows == 240
    for r in index.values():
        assert spark.read.parquet(r.path).count() == r.rows
