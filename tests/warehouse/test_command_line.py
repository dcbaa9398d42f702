from tableferry.warehouse.__main__ import main


def test_save_option_writes_result_as_parquet(spark, data_root, tmp_path):
    main(["terminator_collisions", f"{data_root}/sf0.001", f"--save={tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 18
