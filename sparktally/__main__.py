"""Command line: run a job under spark-submit or `python -m sparktally`.

    python -m sparktally word-count SOURCE_FOLDER OUTPUT_FOLDER
    python -m sparktally run JOB TABLES_FOLDER OUTPUT_FOLDER
    python -m sparktally list
    python -m sparktally table-word-count STORE_FOLDER DATABASE SOURCE_TABLE TARGET_TABLE
    python -m sparktally table-domain-rank STORE_FOLDER DATABASE SOURCE_TABLE TARGET_TABLE
    python -m sparktally refresh-results STORE_FOLDER DATABASE PUT_LOG SENTENCES RESULTS WORDS DOMAINS

`word-count` counts the words of a folder of text files into word<TAB>count lines sorted by
word, refusing an existing output folder. `run` runs one of the table jobs over the Parquet
tables in TABLES_FOLDER and writes its result as Parquet into OUTPUT_FOLDER. The next two count the
words (of content:'') or the domains in search-result slots of one stored table into another one.
`refresh-results` applies the puts of a Parquet log to the stored tables it names, then counts the
words of table SENTENCES into WORDS and the domains of table RESULTS into DOMAINS.
"""

from __future__ import annotations

import argparse
import sys

from sparktally.plans import cells, corpus, crawls, domains, networks, pairs, puts, writes

MODULES = (corpus, cells, crawls, domains, networks, pairs, puts, writes)


def table_jobs() -> dict[str, object]:
    """Every `run_*` job of the plans modules, by name without the prefix."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                jobs[name[4:]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parses the command line and runs one command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="sparktally")
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("word-count", help="count the words of a folder of text files")
    wc.add_argument("source")
    wc.add_argument("output")
    run = sub.add_parser("run", help="run a table job and write its result as Parquet")
    run.add_argument("job", choices=sorted(table_jobs()))
    run.add_argument("tables")
    run.add_argument("output")
    sub.add_parser("list", help="list the table jobs")
    for command, what in (("table-word-count", "words"), ("table-domain-rank", "result domains")):
        between = sub.add_parser(command, help=f"count the {what} of a stored table into another one")
        for name in ("store", "database", "source", "target"):
            between.add_argument(name)
    refresh = sub.add_parser("refresh-results", help="apply a put log, then refresh the stored word and domain counts")
    for name in ("store", "database", "puts", "sentences", "results", "words", "domains"):
        refresh.add_argument(name)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(table_jobs()):
            print(name)
        return 0

    from sparktally.session import build_session, new_work_folder
    from sparktally.sources.store import KeyedStore

    spark = build_session()
    if args.command == "word-count":
        writes.word_count_files(spark, args.source, args.output)
    elif args.command == "table-word-count":
        writes.table_word_count(KeyedStore(spark, args.store, args.database), args.source, args.target)
    elif args.command == "table-domain-rank":
        store = KeyedStore(spark, args.store, args.database)
        writes.domain_rank_table(store, args.source, args.target, new_work_folder(spark, "domain-rank"))
    elif args.command == "refresh-results":
        writes.refresh_results(
            KeyedStore(spark, args.store, args.database), spark.read.parquet(args.puts), args.sentences, args.results,
            args.words, args.domains, new_work_folder(spark, "refresh-results"))
    else:
        table_jobs()[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
