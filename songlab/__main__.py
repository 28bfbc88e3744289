"""Run one job from the command line.

    python -m songlab JOB FOLDER [--model PATH] [--out PATH] [--rows N]
    python -m songlab train CSV --model PATH --predictions PATH
    python -m songlab classify TEXT --model PATH
    python -m songlab --list

``train`` tunes the genre classifier on a header CSV of genre and lyrics, and writes the model and the
predictions of its test rows. ``classify`` predicts the genre of one text. All other jobs read a FOLDER
that holds the Parquet tables. The result is written as Parquet to PATH when
given, otherwise its first N rows are printed. This is an application entry
point, so it creates (and at the end stops) its own session; spark-submit
settings such as spark.checkpoint.dir apply as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from songlab.plans import collection, corpus, serving, streaming, training

_MODULES = (collection, corpus, training, serving, streaming)


def jobs() -> dict:
    """Every public ``(spark, folder)`` function of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found


def result_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The result of the job that the arguments name."""
    if args.job == "train":
        return training.train_on_csv(spark, args.input, args.model, args.predictions)
    if args.job == "classify":
        return serving.predict_text(spark, args.input, args.model)
    if args.model:
        spark.conf.set(serving.MODEL_DIR_CONF, args.model)
    return jobs()[args.job](spark, args.input)


def parsed(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m songlab", description="Run one songlab job.")
    parser.add_argument("job", nargs="?", help="train, classify or a job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding the Parquet tables; the CSV to train on; or the text to classify")
    parser.add_argument("--out", help="write the result as Parquet here (overwriting)")
    parser.add_argument("--model", help="model folder: written by train, read by classify and by prediction jobs, which then train nothing")
    parser.add_argument("--predictions", help="where train writes its predictions as CSV")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        return args
    if args.job not in {"train", "classify", *jobs()} or args.input is None:
        parser.error(f"unknown job {args.job!r} or missing input; see --list")
    if args.job in ("train", "classify") and not args.model or args.job == "train" and not args.predictions:
        parser.error(f"{args.job} needs --model" + " and --predictions" * (args.job == "train"))
    return args


def main(argv: list[str] | None = None) -> None:
    args = parsed(argv)
    if args.list or not args.job:
        for name, job in sorted(jobs().items()):
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"songlab-{args.job}").getOrCreate()
    try:
        result = result_of(spark, args)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            print(f"result: {args.out}")
        else:
            result.show(args.rows, truncate=80)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
