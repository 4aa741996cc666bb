"""CLI subcommands. Each declares its options and passes them to a job."""

import json
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from topicloom.cli.arguments import Arguments
from topicloom.jobs import (
    auditing,
    corpus,
    indexing,
    publishing,
    recommending,
    training,
)
from topicloom.jobs.rebuild import RebuildPipeline
from topicloom.jobs.rollover import Release, roll_over
from topicloom.operators.exact_search import exact_index
from topicloom.operators.key_index import KeyIndex
from topicloom.operators.mixtures import filter_valid_mixtures
from topicloom.operators.neighbors import as_points
from topicloom.operators.training import Training
from topicloom.operators.zorder import ZOrderIndex
from topicloom.sources.buckets import BucketedTable
from topicloom.sources.files import VersionedFolder
from topicloom.sources.lines import read_keyed_documents, read_mixture_files
from topicloom.sources.parts import PartedFolder
from topicloom.streaming import jobs as streaming
from topicloom.streaming.growing import IncrementalRecommender

_DATABASE = "jdbc-properties slices slice-column"
_TEXT = "stopwords term-rule keep-letters"
_MODEL = f"vocabulary {_TEXT}"
_PRIORS = "doc-concentration topic-concentration"
_FITTING = f"iterations method {_PRIORS} seed checkpoint-folder checkpoint-interval"
_TRAINING = f"topic-count vocabulary-size double-precision {_FITTING} {_TEXT}"
_SCORING = f"lexicon segmented {_MODEL}"
_SEARCH = f"index mixtures neighbors {_SCORING} {_DATABASE}"
_STREAM = "requests checkpoint-folder"

CommandHandler = Callable[[Arguments], None]


class Command(NamedTuple):
    run: CommandHandler
    required: list[str]
    optional: list[str]


COMMANDS: dict[str, Command] = {}


def _command(
    required: str, optional: str
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(
            handler, required.split(), optional.split()
        )
        return handler

    return register


def _print_summary(result: Training) -> None:
    print(json.dumps(asdict(result.summary)))


@_command("articles output", f"lexicon keep-letters {_DATABASE}")
def prepare_corpus(args: Arguments) -> None:
    """Convert raw articles to text files with one segmented document per line."""
    articles = args.rows(args.values.articles)
    corpus.write_training_corpus(
        articles, args.segmenter(), args.values.output, args.values.keep_letters
    )


@_command("articles output", f"lexicon keep-letters {_DATABASE}")
def prepare_keyed_corpus(args: Arguments) -> None:
    """Convert raw articles to text files of id,text lines."""
    articles = args.rows(args.values.articles)
    corpus.write_keyed_corpus(
        articles, args.segmenter(), args.values.output, args.values.keep_letters
    )


@_command("corpus report", _TRAINING)
def train_and_report(args: Arguments) -> None:
    """Train a model and write a human-readable topic report."""
    inputs = args.documents(), args.tokenizer(), args.training_options()
    _print_summary(training.train_and_report(*inputs, args.values.report))


@_command("corpus model report", _TRAINING)
def train_and_save(args: Arguments) -> None:
    """Train and save a model, even one too large for a single machine, and write its topic report."""
    inputs = args.documents(), args.tokenizer(), args.training_options()
    _print_summary(
        training.train_and_save(*inputs, args.values.model, args.values.report)
    )


@_command("corpus model terms-table keywords-table", f"{_TRAINING} jdbc-properties")
def train_and_publish(args: Arguments) -> None:
    """Train and save a model, and publish its topic terms and keywords."""
    result = training.train_and_publish(
        args.documents(),
        args.tokenizer(),
        args.training_options(),
        args.values.model,
        args.table(args.values.terms_table),
        args.table(args.values.keywords_table),
    )
    _print_summary(result)


@_command("corpus keyed-corpus model output report", _TRAINING)
def train_and_score(args: Arguments) -> None:
    """Train and save a model, and write the topic mixtures of a second corpus."""
    result = training.train_and_score(
        args.documents(),
        read_keyed_documents(args.spark, *args.values.keyed_corpus),
        args.tokenizer(),
        args.training_options(),
        model_folder=args.values.model,
        mixture_folder=args.values.output,
        report_folder=args.values.report,
    )
    _print_summary(result)


@_command("corpus model output", f"{_FITTING} {_MODEL}")
def continue_training(args: Arguments) -> None:
    """Continue training a saved model, preserving its topic ids, and save the result."""
    inputs = args.documents(), args.model(), args.training_options()
    _print_summary(training.continue_training(*inputs, args.values.output))


@_command("model report", _MODEL)
def report_topics(args: Arguments) -> None:
    """Write a human-readable topic report for a saved model."""
    publishing.write_report(args.model(), args.values.report)


@_command("model terms-table keywords-table", f"{_MODEL} jdbc-properties")
def publish_topics(args: Arguments) -> None:
    """Publish the topic terms and keywords of a saved model."""
    terms_table = args.table(args.values.terms_table)
    keywords_table = args.table(args.values.keywords_table)
    publishing.publish_topics(args.model(), terms_table, keywords_table)


@_command("keyed-corpus model output", _MODEL)
def index_corpus(args: Arguments) -> None:
    """Score id,text lines and write their topic mixtures as (id,[weights]) lines."""
    documents = read_keyed_documents(args.spark, *args.values.keyed_corpus)
    indexing.write_mixture_lines(
        args.scorer().with_mixtures(documents), args.values.output
    )


@_command("articles model table", f"{_SCORING} {_DATABASE}")
def score_articles(args: Arguments) -> None:
    """Score raw articles and write their topic mixtures to a table."""
    articles = args.rows(args.values.articles)
    table = args.table(args.values.table)
    indexing.score_to_table(articles, args.segmenter(), args.scorer(), table)


@_command("mixtures table", "topic-count jdbc-properties")
def publish_mixtures(args: Arguments) -> None:
    """Append stored mixtures that are missing from the published table."""
    publishing.append_mixtures(
        args.archive(args.values.topic_count), args.table(args.values.table)
    )


@_command("mixtures archive", "topic-count")
def compact_archive(args: Arguments) -> None:
    """Compact mixture files into a table deduplicated by article id."""
    lines = read_mixture_files(args.spark, *args.values.mixtures)
    archive = BucketedTable(args.spark, args.values.archive, "articleid")
    indexing.compact_mixture_lines(lines, args.values.topic_count, archive)


@_command("scored archive", f"topic-count {_DATABASE}")
def upsert_archive(args: Arguments) -> None:
    """Upsert mixtures into the archive table, rewriting only the affected buckets."""
    archive = BucketedTable(args.spark, args.values.archive, "articleid")
    indexing.upsert_mixtures(
        args.rows(args.values.scored), args.values.topic_count, archive
    )


@_command("mixtures index", "topic-count")
def build_index(args: Arguments) -> None:
    """Build and save a search index of the archive that later jobs can use instead of the mixture files."""
    lines = read_mixture_files(args.spark, *args.values.mixtures)
    indexing.build_search_index(lines, args.values.topic_count, args.index())


@_command("scored index", _DATABASE)
def merge_into_index(args: Arguments) -> None:
    """Upsert mixtures into a stored index by article id."""
    indexing.merge_into_index(args.rows(args.values.scored), args.index())


@_command("ids index", _DATABASE)
def withdraw_from_index(args: Arguments) -> None:
    """Remove articles from a stored index."""
    args.index().withdraw(args.rows(args.values.ids))


@_command("scored index table", f"neighbors {_DATABASE}")
def search_index(args: Arguments) -> None:
    """Search a stored index and write the nearest neighbors of each query mixture."""
    neighbors = recommending.search_index(
        args.rows(args.values.scored), args.index(), args.values.neighbors
    )
    args.table(args.values.table).replace(neighbors)


@_command("mixtures key-index", "topic-count")
def build_key_index(args: Arguments) -> None:
    """Write an index of the archive sorted by z-order key."""
    points = as_points(args.archive(args.values.topic_count), "articleid", "theta")
    KeyIndex(args.spark, args.values.key_index).write(points)


@_command("scored key-index table", f"topic-count neighbors {_DATABASE}")
def search_key_index(args: Arguments) -> None:
    """Write the articles adjacent to each mixture's z-order key as approximate nearest neighbor candidates."""
    queries = as_points(
        filter_valid_mixtures(args.rows(args.values.scored), args.values.topic_count),
        "query_id",
        "theta",
    )
    candidates = KeyIndex(args.spark, args.values.key_index).neighbors(
        queries, args.values.neighbors
    )
    args.table(args.values.table).replace(
        candidates.withColumnRenamed("id", "query_id")
    )


@_command(
    "corpus keyed-corpus model releases table", f"{_FITTING} {_MODEL} jdbc-properties"
)
def roll_over_model(args: Arguments) -> None:
    """Retrain a model, release it with its index and keywords, and write the changes in related articles."""
    articles = read_keyed_documents(args.spark, *args.values.keyed_corpus)
    changes = roll_over(
        args.whole_model(),
        args.documents(),
        articles,
        args.training_options(),
        args.values.releases,
    )
    args.table(args.values.table).replace(changes)


@_command("requests releases table", f"lexicon segmented {_DATABASE}")
def recommend_from_release(args: Arguments) -> None:
    """Write recommendations for submitted articles using the current release's model, index and keywords."""
    release = Release.current(args.spark, args.values.releases)
    args.table(args.values.table).replace(
        release.responses(args.rows(args.values.requests), args.segmenter())
    )


@_command(
    "mixtures table", "topic-count neighbors approximate key-orders jdbc-properties"
)
def relate_archive(args: Arguments) -> None:
    """Write the related articles for every archived article."""
    archive = args.archive(args.values.topic_count)
    table = args.table(args.values.table)
    zorder_factory = partial(ZOrderIndex, orders=args.values.key_orders)
    index_factory = zorder_factory if args.values.approximate else exact_index
    recommending.write_related_articles(
        archive, table, args.values.neighbors, index_factory
    )


@_command("requests model table", _SEARCH)
def relate_requests(args: Arguments) -> None:
    """Overwrite the output table with recommendations for a table of submitted articles."""
    requests = args.rows(args.values.requests)
    table = args.table(args.values.table)
    recommending.recommend_for_requests(requests, args.recommender(), table)


@_command("articleid html model table", _SEARCH)
def relate_article(args: Arguments) -> None:
    """Overwrite the output table with recommendations for a single article."""
    request = recommending.create_single_request_df(
        args.spark, args.values.articleid, args.values.html
    )
    recommending.recommend_for_requests(
        request, args.recommender(), args.table(args.values.table)
    )


@_command("requests model keywords-table table", _SEARCH)
def recommend(args: Arguments) -> None:
    """Recommend related articles and keywords for submitted articles."""
    requests = args.rows(args.values.requests)
    keywords = args.rows(args.values.keywords_table)
    args.table(args.values.table).replace(
        args.recommender().responses(requests, keywords)
    )


@_command("articleid html model keywords-table", f"appid {_SEARCH}")
def recommend_article(args: Arguments) -> None:
    """Print one article's related ids and keywords, or an empty line if it has no in-vocabulary terms."""
    article = args.values.articleid, args.values.appid, args.values.html
    print(
        recommending.recommend_for_article(
            args.recommender(), args.rows(args.values.keywords_table), *article
        )
        or ""
    )


@_command("articles model mixtures table", f"{_SCORING} {_DATABASE}")
def audit_index(args: Arguments) -> None:
    """Report which stored mixtures are missing, orphaned or stale."""
    articles = args.rows(args.values.articles)
    scorer = args.scorer()
    audit_results = auditing.audit_archive(
        articles, args.archive(scorer.topic_count), args.segmenter(), scorer
    )
    args.table(args.values.table).replace(audit_results)


@_command("keyed-corpus model table", f"neighbors {_MODEL} jdbc-properties")
def evaluate(args: Arguments) -> None:
    """Print how often an article's first half retrieves its second half, and write per-article results."""
    documents = read_keyed_documents(args.spark, *args.values.keyed_corpus)
    table = args.table(args.values.table)
    table.replace(
        auditing.evaluate_split_half_retrieval(
            documents, args.scorer(), args.values.neighbors
        )
    )
    print(json.dumps({"share_found": auditing.share_found(table.read())}))


@_command(
    "training-articles articles requests output", f"lexicon {_TRAINING} {_DATABASE}"
)
def rebuild(args: Arguments) -> None:
    """Run preprocessing, training, indexing and recommendation, skipping completed stages."""
    input_dfs = map(
        args.rows,
        (args.values.training_articles, args.values.articles, args.values.requests),
    )
    RebuildPipeline(
        *input_dfs,
        args.lexicon(),
        args.tokenizer(),
        args.training_options(),
        args.values.output,
    ).run()


@_command(f"{_STREAM} table", "interval lexicon keep-letters jdbc-properties")
def stream_prepare(args: Arguments) -> None:
    """Append incoming articles to the segmented corpus."""
    table = args.table(args.values.table)
    keep_letters = args.values.keep_letters
    streaming.start_preparing(
        args.stream(), args.segmenter(), table, keep_letters
    ).awaitTermination()


@_command(f"{_STREAM} model output", f"interval {_SCORING}")
def stream_index(args: Arguments) -> None:
    """Update each article's topic mixture as new versions arrive."""
    query = streaming.start_indexing(
        args.stream(), args.segmenter(), args.scorer(), args.values.output
    )
    query.awaitTermination()


@_command(f"{_STREAM} model keywords-table table", f"interval {_SEARCH}")
def stream_recommend(args: Arguments) -> None:
    """Recommend related articles and keywords for incoming articles."""
    keywords = args.rows(args.values.keywords_table)
    output_table = args.table(args.values.table)
    streaming.start_recommending(
        args.stream(), args.recommender(), keywords, output_table
    ).awaitTermination()


@_command(
    f"{_STREAM} model index keywords-table table",
    f"mixtures interval patience {_SCORING} {_DATABASE}",
)
def stream_recommend_and_index(args: Arguments) -> None:
    """Write recommendations and index articles in arrival order, initializing a new index from --mixtures."""
    scorer, index = args.scorer(), args.index()
    if args.values.mixtures and not index.has():
        index.build(args.archive(scorer.topic_count), scorer.topic_count)
    keywords = args.rows(args.values.keywords_table)
    output_table = args.table(args.values.table)
    IncrementalRecommender(
        args.segmenter(), scorer, keywords, index, output_table, args.values.patience
    ).run(args.stream())


@_command(f"{_STREAM} model output", f"interval {_SCORING}")
def stream_count_terms(args: Arguments) -> None:
    """Maintain running term counts and flag out-of-vocabulary terms."""
    model, output = args.model(), args.values.output
    streaming.start_counting_terms(
        args.stream(),
        args.segmenter(),
        model.tokenizer,
        model.vocabulary,
        output,
        model.keep_letters,
    ).awaitTermination()


@_command(f"{_STREAM} model output", f"interval {_SCORING}")
def stream_track_topics(args: Arguments) -> None:
    """Maintain daily topic totals for incoming requests."""
    output = args.values.output
    streaming.start_tracking_topics(
        args.stream(), args.segmenter(), args.scorer(), output
    ).awaitTermination()


@_command(f"{_STREAM} model output", f"interval {_SCORING}")
def stream_learn(args: Arguments) -> None:
    """Train a model incrementally on incoming articles, saving a version after each micro-batch."""
    query = streaming.start_learning(
        args.stream(), args.segmenter(), args.whole_model(), args.values.output
    )
    query.awaitTermination()


@_command("output", "superseded")
def list_versions(args: Arguments) -> None:
    """Print an output's current data folders, or the superseded ones that can be deleted."""
    if not (output := PartedFolder(args.spark, args.values.output)).is_parted():
        output = VersionedFolder(args.spark, args.values.output)
    for path in (
        output.superseded_paths() if args.values.superseded else output.current_paths()
    ):
        print(path)
