"""Command-line entry point for the end-to-end jobs.

    spark-submit --py-files verdant.zip verdant/__main__.py <job> [arguments]
    python -m verdant <job> [arguments]

Jobs:
  word-count INPUT OUTPUT                        count words of every text file under INPUT
  classify-tree TRAIN TEST OUTPUT                tune a decision tree and label TEST pages
  classify-logreg TRAIN TEST OUTPUT              tune SGD logistic regression and label TEST pages
  recommend-items RATINGS CATALOG OUTPUT [--user N] [--k K]
  recommend-users RATINGS CATALOG OUTPUT [--item N] [--k K]
  tune-als RATINGS CATALOG OUTPUT                tune ALS, refit on train, report test RMSE
  stream-word-count HOST PORT SINK CHECKPOINT    running word totals every 6 seconds
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="verdant", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count")
    wc.add_argument("input")
    wc.add_argument("output")
    for name in ("classify-tree", "classify-logreg"):
        c = sub.add_parser(name)
        c.add_argument("train")
        c.add_argument("test")
        c.add_argument("output")
    for name, flag in (("recommend-items", "--user"), ("recommend-users", "--item")):
        r = sub.add_parser(name)
        r.add_argument("ratings")
        r.add_argument("catalog")
        r.add_argument("output")
        r.add_argument(flag, type=int, default=196 if flag == "--user" else 100)
        r.add_argument("--k", type=int, default=10)
        r.add_argument("--catalog-encoding", default="UTF-8")
    t = sub.add_parser("tune-als")
    t.add_argument("ratings")
    t.add_argument("catalog")
    t.add_argument("output")
    t.add_argument("--catalog-encoding", default="UTF-8")
    s = sub.add_parser("stream-word-count")
    s.add_argument("host")
    s.add_argument("port", type=int)
    s.add_argument("sink")
    s.add_argument("checkpoint")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"verdant-{args.job}").getOrCreate()
    from verdant.plans import pages, recommend, words
    from verdant.streaming import wordstream

    if args.job == "word-count":
        words.batch_word_count_job(spark, args.input, args.output)
    elif args.job == "classify-tree":
        pages.classify_pages_tree_job(spark, args.train, args.test, args.output)
    elif args.job == "classify-logreg":
        pages.classify_pages_logreg_job(spark, args.train, args.test, args.output)
    elif args.job == "recommend-items":
        recommend.recommend_for_user_job(spark, args.ratings, args.catalog, args.output, args.user, args.k, args.catalog_encoding)
    elif args.job == "recommend-users":
        recommend.recommend_for_item_job(spark, args.ratings, args.catalog, args.output, args.item, args.k, args.catalog_encoding)
    elif args.job == "tune-als":
        recommend.als_tune_and_test_job(spark, args.ratings, args.catalog, args.output, args.catalog_encoding)
    elif args.job == "stream-word-count":
        lines = wordstream.socket_lines(spark, args.host, args.port)
        wordstream.run_running_word_count(lines, args.sink, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
