"""Command line: ``python -m impressionist <data folder> train|predict [--log <JSON Lines path>]``.

``train`` fits, evaluates and saves the click forest and prints its hold-out report;
``predict`` scores every bid request with the saved forest and writes the CSV report. With
``--log`` both work on the JSON Lines files there, and the data folder gives the code tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from impressionist.plans import jobs, json_log


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="impressionist", description=__doc__)
    parser.add_argument("data_dir", help="folder of the Parquet tables")
    parser.add_argument("task", choices=["train", "predict"], nargs="?", default="predict")
    parser.add_argument("--log", help="JSON Lines files to train on or to score")
    parser.add_argument("--output-dir", help="where models and reports go (impressionist.outputDir)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("impressionist").getOrCreate()
    if args.output_dir:
        spark.conf.set("impressionist.outputDir", args.output_dir)
    if args.log:
        codes = jobs.codes(spark, args.data_dir)
        model = jobs.forest_model_path(spark, args.log)
        if args.task == "train":
            json_log.train(spark, args.log, codes, model).show(truncate=False)
            print("model saved to", model)
        else:
            where = jobs.path_for(spark, args.log, "reports", "predictions")
            print(json_log.predict(spark, args.log, codes, model, where).count(), "rows written to", where)
    elif args.task == "train":
        jobs.train_click_forest(spark, args.data_dir).show(truncate=False)
        print("model saved to", jobs.forest_model_path(spark, args.data_dir))
    else:
        report = jobs.predict_click_report(spark, args.data_dir)
        where = jobs.path_for(spark, args.data_dir, "reports", "predictions")
        print(report.count(), "rows written to", where)


if __name__ == "__main__":
    main()
