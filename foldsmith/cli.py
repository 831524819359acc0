"""Command-line interface: ``python -m foldsmith COMMAND ...``.

Input is CSV with a header (a path ending in .csv), Parquet (any other path) or ``table:NAME``. Options that
accept comma-separated lists are paired by position, and the resulting jobs run concurrently.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from foldsmith import queries
from foldsmith.errors import InvalidParametersError, JobError, UnusableData
from foldsmith.functions.names import SEARCHED_SUFFIX, dataset_name
from foldsmith.functions.numbers import DECIMAL_PATTERN, array_argmax
from foldsmith.identity import fingerprint_files, fingerprint
from foldsmith.learners import LEARNERS, get_learner
from foldsmith.learners.base import ParamRange
from foldsmith.learners.store import SavedModel
from foldsmith.learners.training import SCALINGS
from foldsmith.operators import curves, thresholds
from foldsmith.operators.importance import KEEP_THRESHOLD, STRICT_KEEP_THRESHOLD
from foldsmith.operators.parameters import USE_DEFAULTS
from foldsmith.operators.scores import labelled_scores, valid_scores
from foldsmith.operators.splits import (
    StratifiedGroupSplitter,
    HashedFolds,
    Splitter,
    StratifiedFolds,
)
from foldsmith.plans import (
    evaluation,
    prediction,
    score_reports,
    search_reports,
    selection,
)
from foldsmith.plans.batch import DONE, run_each
from foldsmith.plans.calibration import calibrate
from foldsmith.plans.checks import check_dataset
from foldsmith.plans.csv_ingest import ingest_csv
from foldsmith.plans.summary import read_summary, summary_table
from foldsmith.runtime import build_session
from foldsmith.search.fitness import METRICS
from foldsmith.search.genetic import (
    BEST_FILES,
    SearchSettings,
    SearchState,
    format_params,
    run_search,
)
from foldsmith.sources.csv_files import CODE_PAGE_932, UTF_8, write_csv
from foldsmith.sources.datasets import (
    ID_IS_FIRST_COLUMN,
    NO_ID,
    TABLE_PREFIX,
    Dataset,
    read_dataset,
)
from foldsmith.sources.files import Location
from foldsmith.sources.logs import read_logs
from foldsmith.sources.outputs import OutputFolder
from foldsmith.sources.score_files import read_score_files, score_file_stem

log = logging.getLogger(__name__)

Args = argparse.Namespace

_OPTIONS = {
    "data": dict(required=True, help="the data set"),
    "train": dict(required=True, help="the training data"),
    "test": dict(help="the test data"),
    "unlabelled": dict(action="store_true", help="the test data has no target"),
    "id": dict(
        required=True,
        help=f"id column: its name, {ID_IS_FIRST_COLUMN} for the first or {NO_ID} for none",
    ),
    "target": dict(required=True, help="column with the class, a whole number"),
    "key": dict(help="column with a unique integer per row; spares numbering the rows"),
    "text-columns": dict(
        default="", help="comma list of columns that stay text and are no features"
    ),
    "classes": dict(
        type=int,
        help="number of classes; rows with other labels than 0, 1, ... are set aside",
    ),
    "learner": dict(required=True, help=f"one of {', '.join(LEARNERS)}"),
    "learners": dict(default="logistic,rf,xgb,svm", help="comma list of learners"),
    "params": dict(
        default=USE_DEFAULTS,
        help=f"parameter file from a search, or {USE_DEFAULTS} for the defaults",
    ),
    "scaling": dict(
        choices=SCALINGS,
        default="train",
        help="rows by which features are standardised",
    ),
    "folds": dict(type=int, default=5, help="folds or groups per repeat"),
    "repeats": dict(type=int, default=20, help="repeats of the cross-validation"),
    "splitter": dict(
        choices=("stratified", "divide", "hashed"),
        default="stratified",
        help="how folds are made",
    ),
    "ratio": dict(type=float, help="divide into two groups, the first with this share"),
    "seed": dict(type=int, default=0, help="seed of all random choices"),
    "population": dict(type=int, default=10, help="candidates per generation"),
    "generations": dict(type=int, default=5, help="generations per restart"),
    "restarts": dict(type=int, default=1, help="independent random starts"),
    "metric": dict(choices=METRICS, default="f1", help="what the search maximises"),
    "ranges": dict(
        default="",
        help="other ranges for some parameters, such as max_depth=2:6,n_estimators=10:50",
    ),
    "stop-after": dict(type=int, help="pause after this generation, counted from 0"),
    "trace": dict(required=True, help="name of a search's trace in the output folder"),
    "prune-first": dict(
        action="store_true",
        help="drop features without forest importance before searching",
    ),
    "threshold": dict(
        type=float,
        help=f"default {KEEP_THRESHOLD}, or {STRICT_KEEP_THRESHOLD} with --unlabelled",
    ),
    "signed": dict(
        action="store_true", help="also drop features with a negative mean coefficient"
    ),
    "cols": dict(
        required=True, help="file of selected feature positions from a search"
    ),
    "model": dict(required=True, help="folder of a saved model"),
    "file-column": dict(help="column that tells apart several files held in one table"),
    "own-scaling": dict(
        action="store_true",
        help="standardise each file by itself, not by the training data",
    ),
    "scores": dict(required=True, help="comma list of score files"),
    "logs": dict(
        required=True,
        help="comma list of text logs, or of the log folders that searches write",
    ),
    "name": dict(
        required=True,
        choices=sorted(queries.get_jobs()),
        metavar="NAME",
        help="one of %(choices)s",
    ),
    "tables": dict(required=True, help="folder that holds the standard tables"),
    "to": dict(required=True, help="new folder for the CSV file"),
    "out": dict(required=True, help="output folder"),
    "resume": dict(
        action="store_true", help="continue a job that the output folder already holds"
    ),
    "input-encoding": dict(
        default=UTF_8, help=f"of CSV input, for example {CODE_PAGE_932}"
    ),
    "report-encoding": dict(default=UTF_8, help="of metric and importance reports"),
}
_COLUMN_OPTIONS = "id target key classes"
_FOLD_OPTIONS = "folds repeats splitter ratio seed"
_SEARCH_OPTIONS = "population generations restarts metric ranges"
_PRUNING_OPTIONS = "prune-first threshold"
_COMMANDS: dict[str, tuple[Callable[[Args, OutputFolder], object], list[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 0 if all of its jobs succeed, or 1 if any raises a ``JobError``."""
    parser = argparse.ArgumentParser(prog="foldsmith", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(
            args,
            OutputFolder(
                spark or build_session(), args.out, args.resume, args.report_encoding
            ),
        )
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _register_command(name: str, options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = (
            handler,
            f"{options} out resume input-encoding report-encoding".split(),
        )
        return handler

    return register


@_register_command("check", f"train test {_COLUMN_OPTIONS}")
def _check(args: Args, out: OutputFolder) -> None:
    """Report missing values, invalid labels and duplicate ids."""
    check_dataset(
        _read_labelled_dataset(args, out, args.train),
        _read_test_dataset(args, out, args.test),
        out,
    )


@_register_command("ingest", "data id target key text-columns")
def _ingest(args: Args, out: OutputFolder) -> None:
    """Load a CSV dataset into a typed Parquet table and quarantine bad records with their line numbers."""
    text_cols = list(filter(None, args.text_columns.split(",")))
    ingest_csv(
        args.data, args.id, args.target, out, args.key, text_cols, args.input_encoding
    )


@_register_command(
    "cv", f"data {_COLUMN_OPTIONS} learner params scaling {_FOLD_OPTIONS}"
)
def _cross_validate(args: Args, out: OutputFolder) -> None:
    """Evaluate a learner with repeated cross-validation. --data and --params accept comma-separated lists."""

    def run_job(job_out: OutputFolder, source: str, param_file: str) -> None:
        dataset = _read_labelled_dataset(args, out, source)
        params = _read_params(out, param_file)
        evaluation.cross_validate(
            dataset, args.learner, job_out, params, _build_splitter(args), args.scaling
        )

    _run_batch_jobs(run_job, out, args.data, args.params)


@_register_command(
    "holdout", f"train test unlabelled {_COLUMN_OPTIONS} learner params scaling"
)
def _holdout(args: Args, out: OutputFolder) -> None:
    """Train a learner and score test data. --train, --test and --params accept comma-separated lists."""

    def run_job(
        job_out: OutputFolder, test_source: str, train_source: str, param_file: str
    ) -> None:
        datasets = _read_labelled_dataset(args, out, train_source), _read_test_dataset(
            args, out, test_source
        )
        evaluation.evaluate_holdout(
            *datasets,
            args.learner,
            job_out,
            _read_params(out, param_file),
            args.scaling,
        )

    _run_batch_jobs(run_job, out, _require_test_source(args), args.train, args.params)


@_register_command("calibrate", f"train test unlabelled {_COLUMN_OPTIONS} params")
def _calibrate(args: Args, out: OutputFolder) -> None:
    """Calibrate a kernel SVM and write its held-out margins, fitted sigmoid, test scores and reliability report."""
    datasets = _read_labelled_dataset(args, out, args.train), _read_test_dataset(
        args, out, _require_test_source(args)
    )
    calibrate(*datasets, out, _read_params(out, args.params))


@_register_command("compare", f"data {_COLUMN_OPTIONS} learners {_FOLD_OPTIONS}")
def _compare(args: Args, out: OutputFolder) -> None:
    """Cross-validate several learners on the same folds."""
    evaluation.compare_learners(
        _read_labelled_dataset(args, out, args.data),
        args.learners.split(","),
        out,
        _build_splitter(args),
    )


@_register_command(
    "prefilter",
    f"train test unlabelled {_COLUMN_OPTIONS} learner params threshold signed {_FOLD_OPTIONS}",
)
def _prefilter(args: Args, out: OutputFolder) -> None:
    """Drop features with negligible cross-validated importance and write the pruned datasets."""
    train = _read_labelled_dataset(args, out, args.train)
    test = _read_test_dataset(args, out, args.test)
    datasets = [train, test.aligned_with(train)] if test else [train]
    ranking = selection.rank_features(
        train,
        args.learner,
        out,
        _read_params(out, args.params),
        _build_splitter(args),
        args.signed,
    )
    threshold = (
        selection.default_threshold(test) if args.threshold is None else args.threshold
    )
    selection.prune(ranking, datasets, out, threshold)


@_register_command(
    "search",
    f"data {_COLUMN_OPTIONS} learner {_SEARCH_OPTIONS} scaling seed stop-after",
)
def _search(args: Args, out: OutputFolder) -> None:
    """Search feature subsets and hyperparameters, and write the trace and the best result."""
    run_search(
        _read_labelled_dataset(args, out, args.data),
        args.learner,
        out,
        _build_search_settings(args),
        args.stop_after,
    )


@_register_command("search-status", "trace")
def _print_search_status(args: Args, out: OutputFolder) -> None:
    """Print the best candidate as of each generation. Can be used while the search is running."""
    state = SearchState(out / args.trace)
    if not state.n_generations():
        raise UnusableData(f"{state.location} holds no finished generation")
    for best in state.best_so_far().orderBy("generation").collect():
        print(
            best.generation,
            best.fitness,
            ",".join(best.features or []),
            format_params(best.params or {}),
            sep="\t",
        )


@_register_command(
    "search-evaluate",
    f"train test unlabelled {_COLUMN_OPTIONS} learner {_SEARCH_OPTIONS} {_PRUNING_OPTIONS} scaling {_FOLD_OPTIONS}",
)
def _search_and_evaluate(args: Args, out: OutputFolder) -> None:
    """Run a search, keep the selected features, and evaluate the best candidate on --test or by cross-validation."""
    if args.threshold is not None and not args.prune_first:
        raise InvalidParametersError("--threshold needs --prune-first")
    datasets = _read_labelled_dataset(args, out, args.train), _read_test_dataset(
        args, out, args.test
    )
    job_args = (
        *datasets,
        args.learner,
        out,
        _build_search_settings(args),
        _build_splitter(args),
        args.scaling,
    )
    if args.prune_first:
        selection.prune_search_evaluate(*job_args, args.threshold)
    else:
        selection.search_and_evaluate(*job_args)


@_register_command("extract", f"train test unlabelled {_COLUMN_OPTIONS} cols")
def _extract(args: Args, out: OutputFolder) -> None:
    """Write the datasets with only the feature positions that a search selected on --train."""
    train = _read_labelled_dataset(args, out, args.train)
    test = _read_test_dataset(args, out, args.test)
    features = selection.features_at(train, Location(out.spark, args.cols).read_text())
    learner = dataset_name(args.cols).removeprefix(f"{BEST_FILES[2]}_").split("_")[0]
    suffix = SEARCHED_SUFFIX + (learner if learner in LEARNERS else "selected")
    selection.write_cut_down(
        [dataset.narrowed(features, suffix) for dataset in (train, test) if dataset],
        out,
    )


@_register_command("train", f"data {_COLUMN_OPTIONS} learner params scaling")
def _train(args: Args, out: OutputFolder) -> None:
    """Train on all rows and save the model. --data and --params accept comma-separated lists."""

    def run_job(job_out: OutputFolder, source: str, param_file: str) -> None:
        dataset = _read_labelled_dataset(args, out, source)
        prediction.train_model(
            dataset, args.learner, job_out, _read_params(out, param_file), args.scaling
        )

    _run_batch_jobs(run_job, out, args.data, args.params)


@_register_command("predict", "data model id key file-column own-scaling")
def _predict(args: Args, out: OutputFolder) -> None:
    """Apply saved models to new rows. --data and --model accept comma-separated lists."""

    def run_job(job_out: OutputFolder, source: str, model_path: str) -> None:
        saved_model = SavedModel.load(Location(out.spark, model_path))
        extra_cols = [args.file_column] if args.file_column else []
        dataset = read_dataset(
            out.spark,
            source,
            args.id,
            None,
            args.input_encoding,
            key_col=args.key,
            extras=extra_cols,
        )
        prediction.predict(
            dataset, saved_model, job_out, args.file_column, args.own_scaling
        )

    _run_batch_jobs(run_job, out, args.data, args.model)


@_register_command("sweep", "scores")
def _sweep(args: Args, out: OutputFolder) -> None:
    """Pool binary classification score files into one threshold sweep, and write per-file histograms and curves."""
    scores_df, _ = read_score_files(
        out.spark, args.scores.split(","), args.input_encoding
    )
    out.begin(
        "sweep_input", {"scores": args.scores, "fingerprint": fingerprint(scores_df)}
    )
    labelled_df = labelled_scores(
        scores_df.selectExpr("*", "probs[1] AS prob_1", "'pooled' AS folder")
    )
    score_reports.write_pooled_sweeps(labelled_df, ["folder"], out)
    out.csv(
        "score_histogram.csv",
        lambda: thresholds.score_histogram(
            thresholds.bin_counts(labelled_df, ["file_name"])
        ),
    )
    out.csv(
        "curve_points.csv", partial(curves.curve_points, labelled_df, ["file_name"])
    )


@_register_command("rescore", "scores")
def _rescore(args: Args, out: OutputFolder) -> None:
    """Pool score files, predict the class with the highest mean score for each row, and write the metrics."""
    sources = args.scores.split(",")
    scores_df, classes = read_score_files(out.spark, sources, args.input_encoding)
    out.begin(
        "rescore_input",
        {"scores": sources, "classes": classes, "fingerprint": fingerprint(scores_df)},
    )
    pooled_name = "_".join(map(score_file_stem, sources))
    prediction_cols = {
        "pooled": lit(pooled_name),
        "pred_class": lit(classes)[array_argmax("probs")],
    }
    score_reports.rescore(
        valid_scores(scores_df.fillna({"sample_id": ""}), 2).withColumns(
            prediction_cols
        ),
        ["pooled"],
        out,
    )


@_register_command("logs", "logs")
def _logs(args: Args, out: OutputFolder) -> None:
    """Extract best results, progress, feature agreement and the trace from logs. Safe to rerun as the logs grow."""
    lines_df = read_logs(out.spark, args.logs.split(","))
    snapshot_folder = search_reports.next_snapshot_folder(out)
    search_reports.write_best_results(lines_df, snapshot_folder)
    search_reports.write_progress(lines_df, snapshot_folder)
    search_reports.upsert_trace(lines_df, out)


@_register_command("summary", "to")
def _export_summary(args: Args, out: OutputFolder) -> None:
    """Export the cumulative summary of an output folder as CSV."""
    write_csv(
        read_summary(out).orderBy("dataset", "learner", "job"), args.to, out.encoding
    )


@_register_command("compact", "")
def _compact(args: Args, out: OutputFolder) -> None:
    """Compact small files in an output folder's summary table and fitness cache. Safe with concurrent writers."""
    summary_table(out).compact()
    search_reports.fitness_memo(out).table.compact()


@_register_command("job", "name tables")
def _run_builtin_job(args: Args, out: OutputFolder) -> None:
    """Run a built-in job on a folder of the standard tables and write its result as Parquet."""
    job = queries.get_jobs()[args.name]
    job_kwargs = {"out": out} if "out" in inspect.signature(job).parameters else {}
    out.begin(
        args.name,
        {
            "tables": args.tables,
            "files": fingerprint_files(out.spark, f"{args.tables}/*.parquet"),
        },
    )
    out.table(args.name, partial(job, out.spark, args.tables, **job_kwargs))


def _run_batch_jobs(job: Callable, out: OutputFolder, *option_values: str) -> None:
    """Run one job per position in the comma-separated lists.

    A single-entry list applies to every job. The first list determines the output names.
    """
    arg_lists = [value.split(",") for value in option_values]
    n_jobs = max(map(len, arg_lists))
    if any(len(entries) not in (1, n_jobs) for entries in arg_lists):
        raise InvalidParametersError(
            f"the comma lists differ in length: {[len(entries) for entries in arg_lists]}"
        )
    args_per_job = list(
        zip(*(entries * (n_jobs // len(entries)) for entries in arg_lists))
    )
    has_name_collision = (
        len(
            {
                dataset_name(job_args[0].removeprefix(TABLE_PREFIX))
                for job_args in args_per_job
            }
        )
        < n_jobs
    )
    folders = [
        out.within(f"run_{run_no}") if has_name_collision else out
        for run_no in range(1, n_jobs + 1)
    ]
    statuses = run_each(
        out.spark,
        [
            partial(job, folder, *job_args)
            for folder, job_args in zip(folders, args_per_job)
        ],
    )
    if set(statuses) != {DONE}:
        raise JobError(f"not all jobs were done: {statuses}")


def _read_labelled_dataset(args: Args, out: OutputFolder, source: str) -> Dataset:
    classes = range(args.classes) if args.classes else None
    return read_dataset(
        out.spark,
        source,
        args.id,
        args.target,
        args.input_encoding,
        key_col=args.key,
        classes=classes,
    )


def _read_test_dataset(
    args: Args, out: OutputFolder, source: str | None
) -> Dataset | None:
    if source and getattr(args, "unlabelled", False):
        return read_dataset(
            out.spark, source, args.id, None, args.input_encoding, key_col=args.key
        )
    return _read_labelled_dataset(args, out, source) if source else None


def _require_test_source(args: Args) -> str:
    if not args.test:
        raise InvalidParametersError("this command needs --test")
    return args.test


def _read_params(out: OutputFolder, path: str) -> str | None:
    return None if path == USE_DEFAULTS else Location(out.spark, path).read_text()


def _build_splitter(args: Args) -> Splitter:
    if args.ratio is not None:
        return StratifiedGroupSplitter(2, args.repeats, args.seed, args.ratio)
    splitter_cls = {
        "stratified": StratifiedFolds,
        "divide": StratifiedGroupSplitter,
        "hashed": HashedFolds,
    }[args.splitter]
    return splitter_cls(args.folds, args.repeats, args.seed)


def _build_search_settings(args: Args) -> SearchSettings:
    search_budget = args.population, args.generations, args.restarts
    return SearchSettings(
        *search_budget,
        metric=args.metric,
        space=_parse_ranges(args),
        scaling=args.scaling,
        seed=args.seed,
    )


def _parse_ranges(args: Args) -> list[ParamRange]:
    param_kinds = {param.name: param.kind for param in get_learner(args.learner).space}
    ranges = []
    for range_spec in filter(None, args.ranges.split(",")):
        match = re.fullmatch(
            rf"(\w+)=({DECIMAL_PATTERN}):({DECIMAL_PATTERN})", range_spec
        )
        if (
            not match
            or match[1] not in param_kinds
            or float(match[2]) > float(match[3])
        ):
            raise InvalidParametersError(
                f"{range_spec!r} is not name=low:high for one of {list(param_kinds)}"
            )
        ranges.append(
            ParamRange(
                match[1],
                "int" if param_kinds[match[1]] == "int" else "float",
                float(match[2]),
                float(match[3]),
            )
        )
    return ranges
