from candlewick.session import checkpoint_dir, cut_lineage


def test_checkpoint_folder_stays_put_across_checkpoints(spark):
    first = checkpoint_dir(spark)
    df = spark.range(10)
    for _ in range(3):
        df = cut_lineage(df.selectExpr("id + 1 AS id"))
    assert spark.sparkContext.getCheckpointDir() == first
    assert sorted(r.id for r in df.collect()) == list(range(3, 13))
