"""Command-line interface with one subcommand per job. Run `python -m hearthmill <command> --help` for usage."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.errors import InputError
from hearthmill.functions.amenities import AmenityRule
from hearthmill.functions.model_text import HintRule
from hearthmill.models.explainer import DEFAULT_TERM_COUNT, Explainer
from hearthmill.operators import (
    cleaning,
    price_scores,
    recovery_examples,
    recovery_reports,
    search,
    text_features,
)
from hearthmill.operators.blending import MODEL_SOURCE, STATED_SOURCE
from hearthmill.operators.merging import CleanTable
from hearthmill.plans import (
    ingestion,
    outputs,
    pricing,
    recovery,
    review,
    stages,
    themes,
)
from hearthmill.plans.outputs import OutputFolder
from hearthmill.queries import discover_queries
from hearthmill.schema import (
    CORE_TARGETS,
    FEATURE_TABLE_COLUMNS,
    MODES,
    PRICE_SAFE_MODE,
    TARGETS,
)
from hearthmill.session import build_session
from hearthmill.sources import download_folder, phrases, tables
from hearthmill.sources.catalog import SCHEMAS
from hearthmill.streaming import feeds, files, intake, lines
from hearthmill.streaming.sinks import StreamJob


class Call:
    """Holds a command's parsed options and loads the inputs they refer to."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark, self.options = spark, options

    def output(self) -> OutputFolder:
        return self.folder(self.options.output)

    def folder(self, path: str) -> OutputFolder:
        return OutputFolder(self.spark, path)

    def saved(self, name: str, result: DataFrame) -> DataFrame:
        """Return the result, first writing it to Parquet if `--save-in` is set."""
        return (
            result
            if self.options.save_in is None
            else self.folder(self.options.save_in).write_parquet(name, result)
        )

    def exports(self) -> DataFrame:
        return download_folder.read_csv_exports(self.spark, self.options.input)

    def features(self) -> DataFrame:
        return tables.read_listings(
            self.spark, self.options.input, FEATURE_TABLE_COLUMNS
        )

    def feed(self, table_name: str = "raw_listings") -> DataFrame:
        return feeds.read_feed(
            self.spark, tables.require_path(self.spark, self.options.input), table_name
        )

    def labels(self) -> DataFrame:
        if self.options.labels is None:
            return create_local_dataframe(self.spark, [], SCHEMAS["dataset_labels"])
        return tables.read_table(
            self.spark, self.options.labels, ["source_dataset", "state"]
        )

    def amenities(self) -> Sequence[AmenityRule]:
        if self.options.amenities is None:
            return phrases.DEFAULT_AMENITY_RULES
        return phrases.amenity_rules(
            self.typed_table(self.options.amenities, phrases.AMENITY_TABLE_TYPES)
        )

    def hints(self) -> Sequence[HintRule]:
        if self.options.hints is None:
            return phrases.DEFAULT_HINT_RULES
        return phrases.hint_rules(
            self.typed_table(self.options.hints, phrases.HINT_TABLE_TYPES)
        )

    def search_index(self) -> search.SearchIndex:
        return search.SearchIndex.load(
            self.spark, self.folder(self.options.models).path(outputs.SEARCH_INDEX)
        )

    def follow(self, job: StreamJob) -> DataFrame:
        if self.options.every is None:
            return job.catch_up()
        job.start(processingTime=self.options.every).awaitTermination()
        return job.table()

    def typed_table(self, path: str, types: dict[str, str]) -> DataFrame:
        return tables.read_table(self.spark, path, required=types, types=types)


def inspect(ctx: Call) -> DataFrame:
    """Profile a download folder: file formats, dimensions, sample records and unreadable files."""
    inventory = download_folder.inspect_folder(
        ctx.spark, ctx.options.input, ctx.options.preview_rows
    )
    return ingestion.store_inventory(inventory, ctx.output())


def load(ctx: Call) -> DataFrame:
    """Load every readable file in a download folder, regardless of format or size, into one table of cells."""
    return ingestion.store_cells(
        *download_folder.load_folder(ctx.spark, ctx.options.input), ctx.output()
    )


def unify(ctx: Call) -> DataFrame:
    """Build the clean listing table from a directory tree of CSV exports."""
    return (
        ingestion.unify_files(ctx.exports(), ctx.labels(), ctx.output())
        .groupBy("state")
        .count()
    )


def merge(ctx: Call) -> DataFrame:
    """Merge a Parquet table of raw records into the clean table in the output folder."""
    raw_df = ctx.spark.read.schema(SCHEMAS["raw_listings"]).parquet(
        tables.require_path(ctx.spark, ctx.options.input)
    )
    table = CleanTable(ctx.spark, ctx.output().path("merged_listings"))
    table.merge(cleaning.with_state(raw_df, ctx.labels()))
    return table.listings().groupBy("merge_action").count()


def features(ctx: Call) -> DataFrame:
    """Add amenity flags, text statistics and quality scores to a listing table."""
    listings_df = tables.read_listings(
        ctx.spark, ctx.options.input, ["record_id", "state", "text", "list_price"]
    )
    return text_features.quality_by_state(
        ingestion.build_features(listings_df, ctx.amenities(), ctx.output())
    )


def price_table(ctx: Call) -> DataFrame:
    """Rank the feature table's attributes by their importance for price and impute the top five."""
    cells_df = pricing.build_price_table(ctx.features(), ctx.output()).by_attribute()
    return (
        cells_df.filter("was_imputed")
        .groupBy("fill_order", "attribute", "importance_mean")
        .count()
    )


def impute(ctx: Call) -> DataFrame:
    """Impute the six target attributes in the feature table, with and without price as a predictor."""
    recovery.impute_listings(ctx.features(), ctx.hints(), ctx.output())
    return recovery.read_fill_report(ctx.output())


def fit_imputer(ctx: Call) -> DataFrame:
    """Fit the imputer for one mode (default: price-safe) on the feature table and save its models."""
    return recovery.store_imputer(
        ctx.features(), ctx.hints(), ctx.options.mode or PRICE_SAFE_MODE, ctx.output()
    )


def fill_new(ctx: Call) -> DataFrame:
    """Impute missing values in a feature table of new listings with a saved imputer (default: price-safe)."""
    mode = ctx.options.mode or PRICE_SAFE_MODE
    models_folder = ctx.folder(ctx.options.models)
    cells_df = recovery.fill_new_listings(
        ctx.features(), mode, models_folder, ctx.output()
    ).cells
    return recovery_reports.fill_summary(cells_df).filter(f"mode = '{mode}'")


def audit(ctx: Call) -> DataFrame:
    """Show the selected audit view of the imputed tables in an output folder."""
    imputation = review.StoredImputation(ctx.folder(ctx.options.input))
    return ctx.saved(
        f"audit_{ctx.options.view}",
        _AUDIT_VIEWS[ctx.options.view](imputation, ctx.options),
    )


def audit_prices(ctx: Call) -> DataFrame:
    """Score the price model comparison in an output folder, with 95 percent bootstrap confidence intervals."""
    intervals_df = review.price_intervals(
        ctx.folder(ctx.options.input), ctx.options.resamples, ctx.options.seed
    )
    return ctx.saved("price_intervals", intervals_df)


def fit_explainer(ctx: Call) -> DataFrame:
    """Fit text models for the four core attributes on a listing table and save them."""
    listings_df = tables.read_listings(
        ctx.spark, ctx.options.input, ["record_id", "type", "text", *CORE_TARGETS]
    )
    explainer = Explainer.fit(listings_df, ctx.hints())
    explainer.save(ctx.spark, ctx.output().path(outputs.EXPLAINER))
    summary_rows = [
        (target, len(model.coefficients), model.intercept)
        for target, model in explainer.models.items()
    ]
    return create_local_dataframe(
        ctx.spark, summary_rows, "target string, features bigint, intercept double"
    )


def explain(ctx: Call) -> DataFrame:
    """Explain the predictions for one text or a table of texts, using the text models in an output folder."""
    options = ctx.options
    if (options.texts is None) == (options.query_text is None):
        raise InputError("Give either --query-text or --texts.")
    if options.texts is None:
        texts_df = create_local_dataframe(
            ctx.spark, [(1, options.query_text)], "record_id bigint, text string"
        )
    else:
        texts_df = tables.read_listings(ctx.spark, options.texts, ["record_id", "text"])
    explainer = Explainer.load(
        ctx.spark, ctx.folder(options.input).path(outputs.EXPLAINER)
    )
    targets = [options.target] if options.target else CORE_TARGETS
    return ctx.saved(
        "explanations", explainer.explain(texts_df, targets, options.terms)
    )


def evaluate(ctx: Call) -> DataFrame:
    """Mask known values in the feature table and measure how accurately they are imputed."""
    return recovery.evaluate_imputer(
        ctx.features(), ctx.hints(), ctx.output(), ctx.options.hidden_count
    )


def examples(ctx: Call) -> DataFrame:
    """Collect held-out listings from the feature table whose known value is imputed accurately."""
    return recovery.collect_known_examples(ctx.features(), ctx.hints(), ctx.output())


def compare(ctx: Call) -> DataFrame:
    """Compare text, structured and blended price models on the price-safe imputed table."""
    return price_scores.model_metrics(
        pricing.compare_models(ctx.features(), ctx.output())
    )


def cluster(ctx: Call) -> DataFrame:
    """Cluster the descriptions in the feature table into labelled themes."""
    return themes.cluster_listings(
        ctx.features(), ctx.output(), ctx.options.clusters
    ).labels.drop("terms")


def fit_themes(ctx: Call) -> DataFrame:
    """Fit the theme model on the feature table and save its vocabulary, components, centroids and labels."""
    return themes.store_themes(ctx.features(), ctx.output(), ctx.options.clusters)


def assign_themes(ctx: Call) -> DataFrame:
    """Assign the new listings in a feature table to saved themes."""
    assigned_df = themes.assign_themes(
        ctx.features(), ctx.folder(ctx.options.models), ctx.output()
    )
    return assigned_df.groupBy("cluster_id", "cluster_label").count()


def index(ctx: Call) -> DataFrame:
    """Build the search index from the feature table and save it."""
    search_index = search.SearchIndex.build(
        ctx.features(), ctx.output().path(outputs.SEARCH_INDEX)
    )
    return search_index.texts.groupBy("state").count()


def update_index(ctx: Call) -> DataFrame:
    """Upsert a feature table of new or changed listings into a saved search index and delete withdrawn listings."""
    withdrawn_path = ctx.options.withdrawn
    index_path = ctx.folder(ctx.options.models).path(outputs.SEARCH_INDEX)
    withdrawn_df = (
        None
        if withdrawn_path is None
        else ctx.typed_table(withdrawn_path, {"record_id": "bigint"})
    )
    return (
        search.SearchIndex.update(ctx.features(), index_path, withdrawn_df)
        .texts.groupBy("state")
        .count()
    )


def answer(ctx: Call) -> DataFrame:
    """Run a table of search requests (request_id, record_id, query_text, top_k) against a saved search index."""
    matches_df = (
        ctx.search_index()
        .search(ctx.typed_table(ctx.options.input, search.REQUEST_TYPES))
        .matches
    )
    return ctx.output().write_parquet(outputs.SEARCH_MATCHES, matches_df)


def comparables(ctx: Call) -> DataFrame:
    """For each input listing, search a saved index for same-state listings with the most similar descriptions."""
    listings_df = tables.read_listings(
        ctx.spark, ctx.options.input, ["record_id", "state", "text"]
    )
    matches_df = ctx.search_index().comparables(listings_df, ctx.options.top_k)
    return ctx.output().write_parquet(outputs.COMPARABLES, matches_df)


def similar(ctx: Call) -> DataFrame:
    """Find the listings in the feature table that are most similar to a given listing or query text."""
    request = (1, ctx.options.record_id, ctx.options.query_text, ctx.options.top_k)
    requests_df = create_local_dataframe(
        ctx.spark, [request], SCHEMAS["search_requests"]
    )
    result = search.search(ctx.features(), requests_df, [*search.SHOWN_COLUMNS, "text"])
    failed_request = result.unanswerable.first()
    if failed_request is not None:
        raise InputError(
            f"The search has no answer: {failed_request.reason.replace('_', ' ')}."
        )
    return result.matches.drop("request_id").orderBy("match_rank")


def rebuild(ctx: Call) -> DataFrame:
    """Run the full pipeline on a download folder, reusing stages already completed for the same input files."""
    pipeline = stages.all_stages(
        ctx.exports(), ctx.labels(), ctx.amenities(), ctx.hints()
    )
    fingerprint = download_folder.fingerprint_csv_exports(ctx.spark, ctx.options.input)
    completed = stages.run_stages(
        pipeline, ctx.output(), ctx.options.until, ctx.options.redo, fingerprint
    )
    return stages.stored_tables(
        [stage for stage in pipeline if stage.name in completed], ctx.output()
    )


def stream_clean(ctx: Call) -> DataFrame:
    """Deduplicate a stream of raw records and append the resulting listings."""
    return ctx.follow(
        lines.clean_listings(ctx.feed(), ctx.labels(), ctx.options.output)
    )


def stream_intake(ctx: Call) -> DataFrame:
    """Ingest a stream of raw records with bounded state, quarantining those that are late or have no timestamp."""
    delay = timedelta(hours=ctx.options.delay_hours)
    return (
        ctx.follow(
            intake.build_intake_job(ctx.feed(), ctx.labels(), ctx.options.output, delay)
        )
        .groupBy("status")
        .count()
    )


def stream_quality(ctx: Call) -> DataFrame:
    """Maintain daily quality aggregates for a stream of raw records."""
    return ctx.follow(lines.daily_quality(ctx.feed(), ctx.labels(), ctx.options.output))


def stream_repeats(ctx: Call) -> DataFrame:
    """Track duplicate descriptions in a stream of raw records."""
    return ctx.follow(
        lines.repeated_texts(ctx.feed(), ctx.labels(), ctx.options.output)
    )


def stream_fill(ctx: Call) -> DataFrame:
    """Fill missing values in a stream of raw records with values extracted from their descriptions."""
    return ctx.follow(
        lines.fill_stated_values(
            ctx.feed(), ctx.labels(), ctx.amenities(), ctx.options.output
        )
    )


def stream_prices(ctx: Call) -> DataFrame:
    """Predict prices for a stream of raw records with a text model that is fitted and saved on the first run."""
    training_df = tables.read_listings(
        ctx.spark, ctx.options.training, ["text", "list_price"]
    )
    model = pricing.stored_text_model(
        cleaning.with_normalized_text(training_df), ctx.output()
    )
    return ctx.follow(lines.score_prices(ctx.feed(), model, ctx.options.output))


def stream_files(ctx: Call) -> DataFrame:
    """Maintain a table of the records from the latest version of each incoming CSV file."""
    return ctx.follow(
        files.current_records(
            ctx.feed("download_files"), ctx.labels(), ctx.options.output
        )
    )


def query(ctx: Call) -> DataFrame:
    """Run a named query on a data folder."""
    return ctx.saved(
        ctx.options.name,
        discover_queries()[ctx.options.name](ctx.spark, ctx.options.input),
    )


def _at_least_one(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


_AUDIT_VIEWS: dict[str, Callable[[review.StoredImputation, Namespace], DataFrame]] = {
    "fills": lambda imputation, _: imputation.audit(),
    "confident": lambda imputation, options: recovery_examples.confident_fills(
        imputation.fills,
        imputation.listings,
        options.min_confidence,
        options.mode,
        options.target,
        options.source,
    ),
    "listings": lambda imputation, options: recovery_examples.explore_listings(
        imputation.repaired_listings(),
        options.mode,
        options.state,
        quality_only=not options.any_text,
    ),
    "influence": lambda imputation, _: recovery_examples.text_influence_examples(
        imputation.fills, imputation.listings
    ),
    "report": lambda imputation, _: recovery_reports.fill_summary(imputation.fills),
    "missingness": lambda imputation, _: recovery_reports.missingness_before_after(
        imputation.fills
    ),
    "modes": lambda imputation, _: recovery_reports.mode_fill_difference(
        imputation.fills
    ),
}

_OPTIONS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--input": {
        "required": True,
        "help": "the folder to read, or a table: .parquet, .csv, .tsv, .json or .jsonl",
    },
    "--output": {"required": True, "help": "the folder to write to"},
    "--save-in": {"help": "a folder in which to store the result as a Parquet table"},
    "--labels": {
        "help": "a table of source_dataset and state (default: a folder's name is its state)"
    },
    "--amenities": {
        "help": "a table of phrase, amenity and whole_word (default: the built-in phrases)"
    },
    "--hints": {
        "help": "a table of rule_no, target, phrase and token (default: the built-in hints)"
    },
    "--training": {"required": True, "help": "the listing table to fit the model on"},
    "--preview-rows": {
        "type": int,
        "default": 3,
        "help": "records to show of each file",
    },
    "--hidden-count": {
        "type": _at_least_one,
        "default": recovery.DEFAULT_HIDDEN_COUNT,
        "help": "values to hide",
    },
    "--clusters": {
        "type": _at_least_one,
        "default": themes.DEFAULT_CLUSTER_COUNT,
        "help": "the number of themes",
    },
    "--record-id": {"type": int, "help": "the listing to compare with"},
    "--query-text": {"help": "the text to compare with or to explain"},
    "--top-k": {
        "type": _at_least_one,
        "default": search.DEFAULT_TOP_K,
        "help": "the number of matches",
    },
    "--models": {
        "required": True,
        "help": "the output folder that holds the stored imputer, themes or index",
    },
    "--withdrawn": {
        "help": "a table with the record_id of each listing to take out of the index"
    },
    "--view": {
        "choices": list(_AUDIT_VIEWS),
        "default": "fills",
        "help": "what to show (default: every fill)",
    },
    "--mode": {"choices": MODES, "help": "with or without the price"},
    "--target": {"choices": TARGETS, "help": "only this attribute"},
    "--source": {
        "choices": (STATED_SOURCE, MODEL_SOURCE),
        "help": "confident view: only fills from this source",
    },
    "--min-confidence": {
        "type": float,
        "default": 0.8,
        "help": "confident view: the lowest confidence",
    },
    "--state": {"help": "listings view: only this state"},
    "--any-text": {
        "action": "store_true",
        "help": "listings view: also those with a poor description",
    },
    "--resamples": {
        "type": _at_least_one,
        "default": price_scores.RESAMPLES,
        "help": "bootstrap resamples",
    },
    "--seed": {"type": int, "default": 0, "help": "the seed of the resamples"},
    "--texts": {"help": "a table of record_id and text to explain"},
    "--terms": {
        "type": _at_least_one,
        "default": DEFAULT_TERM_COUNT,
        "help": "features to list for each guess",
    },
    "--until": {"metavar": "STAGE", "help": "stop after this stage"},
    "--redo": {
        "metavar": "STAGE",
        "nargs": "+",
        "default": (),
        "help": "run these again, and all built on them",
    },
    "--delay-hours": {
        "type": float,
        "default": intake.ALLOWED_LATENESS / timedelta(hours=1),
        "help": "how late a line is still accepted",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute' (default: catch up and stop)",
    },
}

_COMMANDS: dict[Callable[[Call], DataFrame], tuple[str, ...]] = {
    inspect: ("--output", "--preview-rows"),
    load: ("--output",),
    unify: ("--output", "--labels"),
    merge: ("--output", "--labels"),
    features: ("--output", "--amenities"),
    price_table: ("--output",),
    impute: ("--output", "--hints"),
    fit_imputer: ("--output", "--hints", "--mode"),
    fill_new: ("--output", "--models", "--mode"),
    audit: (
        "--view",
        "--mode",
        "--target",
        "--source",
        "--min-confidence",
        "--state",
        "--any-text",
        "--save-in",
    ),
    audit_prices: ("--resamples", "--seed", "--save-in"),
    fit_explainer: ("--output", "--hints"),
    explain: ("--query-text", "--texts", "--target", "--terms", "--save-in"),
    evaluate: ("--output", "--hints", "--hidden-count"),
    examples: ("--output", "--hints"),
    compare: ("--output",),
    cluster: ("--output", "--clusters"),
    fit_themes: ("--output", "--clusters"),
    assign_themes: ("--output", "--models"),
    index: ("--output",),
    update_index: ("--models", "--withdrawn"),
    answer: ("--output", "--models"),
    comparables: ("--output", "--models", "--top-k"),
    similar: ("--record-id", "--query-text", "--top-k"),
    rebuild: ("--output", "--labels", "--amenities", "--hints", "--until", "--redo"),
    stream_clean: ("--output", "--labels", "--every"),
    stream_intake: ("--output", "--labels", "--delay-hours", "--every"),
    stream_quality: ("--output", "--labels", "--every"),
    stream_repeats: ("--output", "--labels", "--every"),
    stream_fill: ("--output", "--labels", "--amenities", "--every"),
    stream_prices: ("--output", "--training", "--every"),
    stream_files: ("--output", "--labels", "--every"),
    query: ("name", "--save-in"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthmill", description="Clean, repair and analyse property listings."
    )
    parser.add_argument(
        "--master",
        help="the Spark master (default: that of spark-submit, else this machine)",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in ("--input", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.command(Call(build_session(options.master), options)).show(
            options.show, truncate=80
        )
    except InputError as error:
        raise SystemExit(str(error)) from None
