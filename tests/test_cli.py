"""The command line trains and saves the forest, then scores with the saved model."""

import glob
import os

from impressionist.__main__ import main
from impressionist.sources.storage import OUTPUT_DIR_CONF
from tests.conftest import data_dir


def test_train_then_predict(spark, scratch, capsys):
    before = spark.conf.get(OUTPUT_DIR_CONF, None)
    try:
        main([data_dir("sf0.001"), "train", "--output-dir", scratch])
        assert "model saved to" in capsys.readouterr().out
        assert glob.glob(f"{scratch}/*/*/models/click_forest/stages")
        main([data_dir("sf0.001"), "predict", "--output-dir", scratch])
        assert "rows written to" in capsys.readouterr().out
        reports = glob.glob(f"{scratch}/*/*/reports/predictions/part-*.csv")
        assert reports
        with open(reports[0], encoding="utf-8") as f:
            assert f.readline().startswith("label,request_id,impid")
    finally:
        if before is not None:
            spark.conf.set(OUTPUT_DIR_CONF, before)
    assert os.path.isdir(scratch)
