"""Datasets with an ID, a target and numeric features, loaded from CSV, Parquet or a catalog table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    unwrap_udt,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from foldsmith.errors import UnusableData
from foldsmith.functions.names import dataset_name, quoted
from foldsmith.functions.numbers import (
    all_finite_sql,
    array_literal_sql,
    parse_decimal_sql,
)
from foldsmith.identity import fingerprint
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.runtime import materialize, setting_applied
from foldsmith.sources.csv_files import (
    MALFORMED_LINE_COL,
    UTF_8,
    allow_encoding,
    read_csv,
)

TABLE_PREFIX = "table:"

# Sentinel values accepted in place of an ID column name.
NO_ID = "0"
ID_IS_FIRST_COLUMN = "1"

# Above this limit, features are packed into a single array column; see :class:`PackedDataset`.
MAX_FEATURE_COLUMNS = 256

# Approximate number of values per Parquet reader batch when scanning wide rows.
VALUES_PER_SCAN_BATCH = 2**20

# Derived datasets share the same ``cells`` DataFrame, so cache its fingerprint to avoid rescanning it.
_fingerprints: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@dataclass(frozen=True)
class Dataset:
    """A dataset with standardized column names that keeps the original names as metadata.

    ``cells`` contains ``row_id``, ``sample_id``, ``malformed_line``, the ``extras``, and a raw (``raw_*``)
    and a numeric (``value_*``) column for the target and each feature. ``slots`` maps feature names,
    in file order, to the indices of those columns. A row is valid only if every feature in ``slots``
    is finite, even though models use only the ``selected`` ones. Results for different feature
    selections therefore cover the same rows and are comparable.
    """

    name: str
    cells: DataFrame
    slots: Mapping[str, int]
    selected: Sequence[str]
    id_col: str | None
    target_col: str | None
    classes: Sequence[int] | None = None
    extras: Sequence[str] = ()
    origin: str = ""

    @classmethod
    def from_frame(
        cls,
        frame: DataFrame,
        name: str,
        id_col: str | None,
        target_col: str | None = None,
        *,
        key_col: str | None = None,
        features: Sequence[str] | None = None,
        classes: Iterable[int] | None = None,
        extras: Sequence[str] = (),
        origin: str = "",
    ) -> Dataset:
        """Create a dataset from a DataFrame with one column per feature.

        ``key_col`` is a unique integer column that defines the row order; if omitted, rows are numbered
        in file order. ``features`` defaults to all columns without another role, and ``classes`` to
        all integer-valued labels. ``extras`` are passed through to the scores. ``origin`` identifies
        the data source; a job cannot be resumed with a different one.
        """
        if id_col not in frame.columns:
            id_col = {NO_ID: None, ID_IS_FIRST_COLUMN: frame.columns[0]}.get(
                id_col, id_col
            )
        role_cols = [
            column
            for column in (id_col, target_col, key_col, *extras)
            if column is not None
        ]
        if features is None:
            features = [
                column
                for column in frame.columns
                if column not in (*role_cols, MALFORMED_LINE_COL)
            ]
        _require_columns(name, [*role_cols, *features], frame.columns)
        if not features:
            raise UnusableData(f"{name} has no feature column")

        column_types = {field.name: field.dataType for field in frame.schema}
        columns = _build_role_exprs(column_types, id_col, target_col, extras)
        is_wide = len(features) > MAX_FEATURE_COLUMNS
        if is_wide:
            has_strings = any(
                isinstance(column_types[feature], StringType) for feature in features
            )
            cells = (
                _build_cast_expr(
                    feature,
                    column_types[feature],
                    "string" if has_strings else "double",
                )
                for feature in features
            )
            columns.append(f"array({', '.join(cells)}) AS raw_features")
        else:
            for slot, feature in enumerate(features):
                columns += _build_cell_exprs(feature, column_types[feature], slot)
        cells = _select_with_row_id(frame, key_col, columns)
        if is_wide and has_strings:
            cells = cells.selectExpr(
                "*",
                f"transform(raw_features, cell -> {parse_decimal_sql('cell')}) AS numbers",
            )
        if is_wide and (key_col or has_strings) and not cells.isStreaming:
            cells = materialize(cells)
        slots = {feature: slot for slot, feature in enumerate(features)}
        labels = None if classes is None else tuple(sorted(classes))
        dataset_cls = PackedDataset if is_wide else Dataset
        return dataset_cls(
            name,
            cells,
            slots,
            tuple(features),
            id_col,
            target_col,
            labels,
            tuple(extras),
            origin,
        )

    @staticmethod
    def from_array(
        frame: DataFrame,
        name: str,
        id_col: str | None,
        target_col: str | None,
        array_col: str,
        features: Sequence[str],
        *,
        key_col: str | None = None,
        classes: Iterable[int] | None = None,
        origin: str = "",
    ) -> PackedDataset:
        """Like :meth:`from_frame`, but read the values of ``features`` from the numeric array ``array_col``.

        If a row's array is null or has the wrong length, all of its features are set to null.
        """
        _require_columns(
            name, filter(None, (id_col, target_col, key_col, array_col)), frame.columns
        )
        slots = _build_slot_mapping(name, features)
        values_expr = f"{quoted(array_col)}::array<double>"
        null_array = f"array_repeat(double(NULL), {len(features)})"
        columns = _build_role_exprs(
            {field.name: field.dataType for field in frame.schema},
            id_col,
            target_col,
            (),
        )
        columns.append(
            f"IF(size({quoted(array_col)}) = {len(features)}, {values_expr}, {null_array}) AS raw_features"
        )
        cells = _select_with_row_id(frame, key_col, columns)
        labels = None if classes is None else tuple(sorted(classes))
        return PackedDataset(
            name, cells, slots, tuple(features), id_col, target_col, labels, (), origin
        )

    @staticmethod
    def from_vectors(
        frame: DataFrame,
        name: str,
        id_col: str | None,
        target_col: str | None,
        vector_col: str,
        features: Sequence[str],
        *,
        key_col: str | None = None,
        classes: Iterable[int] | None = None,
        origin: str = "",
    ) -> SparseDataset:
        """Like :meth:`from_array`, but for Spark ML vectors. Implicit zeros are never stored or shuffled."""
        _require_columns(
            name, filter(None, (id_col, target_col, key_col, vector_col)), frame.columns
        )
        slots = _build_slot_mapping(name, features)
        columns = _build_role_exprs(
            {field.name: field.dataType for field in frame.schema},
            id_col,
            target_col,
            (),
        )
        cells = _select_with_row_id(
            frame, key_col, [*columns, f"{quoted(vector_col)} AS vector"]
        )
        size, indices, values = (
            unwrap_udt("vector")[field_name]
            for field_name in ("size", "indices", "values")
        )
        has_expected_size = coalesce(size, F.size(values)) == len(slots)
        indices = coalesce(indices, sequence(lit(0), lit(len(slots) - 1)))
        null_array = expr(f"array_repeat(double(NULL), {len(slots)})")
        feature_cols = {
            "listed": when(
                has_expected_size,
                struct(indices.alias("indices"), values.alias("values")),
            ),
            "raw_features": when(
                has_expected_size, vector_to_array(col("vector"))
            ).otherwise(null_array),
        }
        cells = cells.withColumns(feature_cols).drop("vector")
        labels = None if classes is None else tuple(sorted(classes))
        return SparseDataset(
            name,
            cells,
            slots,
            tuple(features),
            id_col,
            target_col,
            labels,
            (),
            origin,
            len(slots),
        )

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    @property
    def feature_names(self) -> list[str]:
        """The selected feature names sorted by code point, matching the order of the ``features`` array."""
        return sorted(self.selected)

    def describe(self) -> dict:
        """Return the metadata that a job records to detect changed input on resume."""
        return {
            "name": self.name,
            "origin": self.origin,
            "fingerprint": self.fingerprint(),
            "features": self.feature_names,
            "target": self.target_col,
            "classes": self.classes,
        }

    def fingerprint(self) -> str:
        """Return the row count and a hash of all values. The result is independent of partitioning."""
        if self.cells not in _fingerprints:
            with self.scanning():
                _fingerprints[self.cells] = fingerprint(self._own_cells)
        return _fingerprints[self.cells]

    def scanning(self) -> AbstractContextManager:
        """Return a context manager that tunes the session's scan settings for this dataset's row width."""
        return nullcontext()

    def narrowed(self, features: Iterable[str], suffix: str = "") -> Dataset:
        """Return a copy that selects ``features`` in the given order, with ``suffix`` appended to its name."""
        features = tuple(dict.fromkeys(features))
        _require_columns(self.name, features, self.slots)
        return replace(self, name=self.name + suffix, selected=features)

    def in_file_order(self, features: Iterable[str]) -> list[str]:
        return sorted(
            features,
            key={name: index for index, name in enumerate(self.selected)}.__getitem__,
        )

    def restricted(self, features: Iterable[str]) -> Dataset:
        """Return a copy limited to ``features``, so that other features no longer affect row validity."""
        subset = self.narrowed(features)
        return replace(
            subset, slots={name: self.slots[name] for name in subset.selected}
        )

    def aligned_with(self, train: Dataset) -> Dataset:
        """Align test data with the features, selection and classes of ``train``, matching features by name."""
        return replace(
            self.restricted(train.slots).narrowed(train.selected), classes=train.classes
        )

    def unlabelled(self) -> Dataset:
        return replace(self, target_col=None)

    def rows(self) -> DataFrame:
        """Return all rows with ``row_id``, ``sample_id``, the extras, ``true_class`` (if labelled) and ``features``."""
        return self._project(self.cells)

    def labels(self) -> DataFrame:
        """Return each row's target as the double column ``label``, or null if it is not numeric."""
        return self.cells.selectExpr("value_target AS label")

    def usable(self) -> DataFrame:
        """Return the :meth:`rows` that are valid for training or scoring."""
        return self._project(self.cells.filter(self._is_usable))

    def compact(self) -> DataFrame:
        """Return the :meth:`usable` rows, in :mod:`~foldsmith.functions.sparse` format if the dataset is sparse."""
        return self.usable()

    def rejected(self) -> DataFrame:
        """Return the invalid rows with a ``reason``, the ``bad_features`` and the raw feature strings in ``cells``."""
        names_expr = array_literal_sql(self.slots, "string")
        slots = list(self.slots.values())
        name_if_invalid = "(name, value) -> IF(abs(value) < double('inf'), NULL, name)"
        return (
            self.cells.filter(f"({self._is_usable}) IS NOT TRUE")
            .withColumn("dataset", lit(self.name))
            .selectExpr(
                "dataset",
                "row_id",
                "sample_id",
                f"""CASE WHEN malformed_line IS NOT NULL THEN 'bad_shape'
                         WHEN {self._has_valid_label} THEN 'bad_feature' ELSE 'bad_target' END AS reason""",
                f"array_compact(zip_with({names_expr}, {self._numbers(slots)}, {name_if_invalid})) AS bad_features",
                f"string({'raw_target' if self.target_col else 'NULL'}) AS target_text",
                f"map_from_arrays({names_expr}, {self._texts(slots)}) AS cells",
                "malformed_line",
            )
        )

    def table(self) -> DataFrame:
        """Return the raw ID, selected features and target of all rows under their original column names."""
        columns = [
            (self.id_col, "sample_id"),
            *((name, self._raw(self.slots[name])) for name in self.selected),
        ]
        columns.append((self.target_col, "raw_target"))
        return self.cells.selectExpr(
            *(f"{column} AS {quoted(name)}" for name, column in columns if name)
        )

    @property
    def _own_cells(self) -> DataFrame:
        return self.cells

    @property
    def _has_valid_label(self) -> str:
        if not self.target_col:
            return "true"
        if self.classes is None:
            return "value_target = try_cast(value_target AS int)"
        return f"value_target IN ({', '.join(map(str, self.classes))})"

    @property
    def _is_usable(self) -> str:
        return (
            f"malformed_line IS NULL AND {self._has_valid_label} AND {self._all_finite}"
        )

    @property
    def _all_finite(self) -> str:
        # Spark orders NaN above all numbers. A single greatest() keeps the expression tree shallow for wide data.
        abs_values = ", ".join(
            f"coalesce(abs(value_{slot}), double('NaN'))"
            for slot in self.slots.values()
        )
        return f"greatest(0D, {abs_values}) < double('inf')"

    def _raw(self, slot: int) -> str:
        return f"raw_{slot}"

    def _texts(self, slots: list[int]) -> str:
        return f"array({', '.join(f'string(raw_{slot})' for slot in slots)})"

    def _numbers(self, slots: list[int]) -> str:
        return f"array({', '.join(f'value_{slot}' for slot in slots)})"

    def _project(self, cells: DataFrame, features: str | None = None) -> DataFrame:
        label_exprs = (
            ["try_cast(value_target AS int) AS true_class"] if self.target_col else []
        )
        features = features or self._numbers(
            [self.slots[name] for name in self.feature_names]
        )
        return cells.selectExpr(
            "row_id",
            "sample_id",
            *map(quoted, self.extras),
            *label_exprs,
            f"{features} AS features",
        )


@dataclass(frozen=True)
class PackedDataset(Dataset):
    """A wide dataset that packs its features into one array, as separate columns would take Spark minutes to plan.

    Slots are indices into the ``raw_features`` array. If it holds strings, ``numbers`` holds the parsed values.
    """

    def scanning(self) -> AbstractContextManager:
        batch_size = min(
            4096, 1 + VALUES_PER_SCAN_BATCH // (1 + max(self.slots.values()))
        )
        return setting_applied(
            self.spark, "spark.sql.parquet.columnarReaderBatchSize", str(batch_size)
        )

    @property
    def _all_finite(self) -> str:
        return all_finite_sql(self._numbers(sorted(self.slots.values())))

    def _raw(self, slot: int) -> str:
        return f"raw_features[{slot}]"

    def _texts(self, slots: list[int]) -> str:
        return f"{_build_select_slots_expr('raw_features', slots)}::array<string>"

    def _numbers(self, slots: list[int]) -> str:
        has_strings = isinstance(
            self.cells.schema["raw_features"].dataType.elementType, StringType
        )
        return _build_select_slots_expr(
            "numbers" if has_strings else "raw_features", slots
        )


@dataclass(frozen=True)
class SparseDataset(PackedDataset):
    """A sparse dataset with ``width`` features.

    ``listed`` holds each row's stored indices and values. The dense ``raw_features`` array is computed only when read.
    """

    width: int = 0

    def compact(self) -> DataFrame:
        slots = [self.slots[name] for name in self.feature_names]
        valid_df = self.cells.filter(self._is_usable)
        return self._project(valid_df, self._listed(slots))

    @property
    def _own_cells(self) -> DataFrame:
        return self.cells.drop("raw_features")

    @property
    def _all_finite(self) -> str:
        values_expr = f"{self._listed(sorted(self.slots.values()))}.values"
        return f"(size({values_expr}) = 0 OR {all_finite_sql(values_expr)})"

    def _listed(self, slots: list[int]) -> str:
        """Build a SQL expression that selects the sparse entries in ``slots``, reindexed by position in that list."""
        if slots == list(range(self.width)):
            return "listed"
        index_by_slot = {slot: index for index, slot in enumerate(slots)}
        index = f"{array_literal_sql([index_by_slot.get(slot, -1) for slot in range(self.width)], 'int')}[entry.indices]"
        selected_entries = (
            f"filter(arrays_zip(listed.indices, listed.values), entry -> {index} >= 0)"
        )
        return f"named_struct('indices', transform({selected_entries}, entry -> {index}), 'values', {selected_entries}.values)"


def read_frame(spark: SparkSession, source: str, encoding: str = UTF_8) -> DataFrame:
    """Read ``table:NAME`` from the catalog, ``.csv`` or ``.csv.gz`` as CSV with a header, and other paths as Parquet."""
    try:
        if source.startswith(TABLE_PREFIX):
            return spark.table(source.removeprefix(TABLE_PREFIX))
        if source.rstrip("/").endswith((".csv", ".csv.gz")):
            return read_csv(spark, source, encoding)
        return spark.read.parquet(source)
    except AnalysisException as error:
        raise UnusableData(f"cannot read {source}: {error}") from error


def read_dataset(
    spark: SparkSession,
    source: str,
    id_col: str | None,
    target_col: str | None = None,
    encoding: str = UTF_8,
    **layout,
) -> Dataset:
    """Load a dataset using :func:`read_frame`. IDs are kept as strings to preserve leading zeros.

    ``layout`` is forwarded as keyword arguments to :meth:`Dataset.from_frame`.
    """
    name = dataset_name(source.removeprefix(TABLE_PREFIX))
    with allow_encoding(spark, encoding):
        df = read_frame(spark, source, encoding)
        dataset = Dataset.from_frame(
            df, name, id_col, target_col, origin=source.rstrip("/"), **layout
        )
        if MALFORMED_LINE_COL in df.columns and layout.get("key_col"):
            dataset = replace(dataset, cells=materialize(dataset.cells))
    if layout.get("key_col"):
        key_counts = aggregate(dataset.cells, ["row_id"], "count(*) AS n")
        if not key_counts.filter("n > 1 OR row_id IS NULL").isEmpty():
            raise UnusableData(
                f"{layout['key_col']} is not a unique integer in every row of {name}"
            )
    return dataset


def matching_columns(
    frame: DataFrame, starts: str = "", ends: str = "", contains: str = ""
) -> list[str]:
    """Return the column names that match the given prefix, suffix and substring, in schema order."""
    return [
        name
        for name in frame.columns
        if name.startswith(starts) and name.endswith(ends) and contains in name
    ]


def _build_slot_mapping(name: str, features: Sequence[str]) -> dict[str, int]:
    if not features or len(set(features)) < len(features):
        raise UnusableData(f"the features of {name} need distinct names")
    return {feature: slot for slot, feature in enumerate(features)}


def _select_with_row_id(
    frame: DataFrame, key_col: str | None, columns: Sequence[str]
) -> DataFrame:
    return (
        frame.selectExpr(f"bigint({quoted(key_col)}) AS row_id", *columns)
        if key_col
        else _assign_row_ids(frame, columns)
    )


def _assign_row_ids(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign consecutive zero-based row IDs in file order, parsing the input once and without shuffling it."""
    try:
        metadata = frame.metadataColumn("_metadata")
        split_key = struct(
            metadata["file_path"].alias("file"),
            metadata["file_block_start"].alias("start"),
        )
    except AnalysisException:
        split_key = spark_partition_id()
    indexed_df = frame.withColumns(
        {"_split": split_key, "_place": monotonically_increasing_id()}
    )
    cells = materialize(indexed_df.selectExpr("_split", "_place", *columns))
    # The unpartitioned window is cheap because it processes only one row per input split.
    split_stats = aggregate(
        cells, ["_split"], "count(*) AS n", "min(_place) AS first_place"
    )
    split_offsets = split_stats.selectExpr(
        "_split", "sum(n) OVER (ORDER BY _split) - n - first_place AS _shift"
    )
    joined_df = join_lookup(cells, split_offsets, ["_split"], spread_by=["_place"])
    return joined_df.selectExpr(
        "_place + _shift AS row_id", "* EXCEPT (_split, _place, _shift)"
    )


def _build_role_exprs(
    column_types: Mapping[str, DataType],
    id_col: str | None,
    target_col: str | None,
    extras: Sequence[str],
) -> list[str]:
    return [
        f"string({quoted(id_col) if id_col else 'NULL'}) AS sample_id",
        f"string({MALFORMED_LINE_COL if MALFORMED_LINE_COL in column_types else 'NULL'}) AS malformed_line",
        *map(quoted, extras),
        *(
            _build_cell_exprs(target_col, column_types[target_col], "target")
            if target_col
            else []
        ),
    ]


def _build_cell_exprs(column: str, column_type: DataType, slot: int | str) -> list[str]:
    value_expr = (
        parse_decimal_sql(quoted(column))
        if isinstance(column_type, StringType)
        else _build_cast_expr(column, column_type)
    )
    return [f"{quoted(column)} AS raw_{slot}", f"{value_expr} AS value_{slot}"]


def _build_cast_expr(column: str, column_type: DataType, kind: str = "double") -> str:
    """Build a SQL cast of ``column`` to ``kind``. Types other than boolean, numeric and string become null."""
    if isinstance(column_type, BooleanType):
        return f"{kind}(int({quoted(column)}))"
    return f"{kind}({quoted(column) if isinstance(column_type, (NumericType, StringType)) else 'NULL'})"


def _build_select_slots_expr(array: str, slots: list[int]) -> str:
    if slots == list(range(len(slots))):
        return f"IF(size({array}) = {len(slots)}, {array}, slice({array}, 1, {len(slots)}))"
    return f"transform({array_literal_sql(slots, 'int')}, slot -> {array}[slot])"


def _require_columns(
    name: str, required: Iterable[str], available: Iterable[str]
) -> None:
    missing = sorted(set(required) - set(available))
    if missing:
        raise UnusableData(f"{name} lacks the columns {missing}")
