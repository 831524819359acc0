"""Hash a job's dependencies so that it is never resumed with different code or inputs.

A digest is stable across processes and changes with anything that could affect a result. For a function, it
covers the code, defaults, closure variables, and referenced globals and helpers, but not the function's name
or source location. Code from installed libraries is hashed by name only.

An object can override this with a string attribute ``identity``. Objects that mutate during use, such as
a rule that counts its calls, need this attribute for a job to be resumed within the same process.
"""

from __future__ import annotations

import hashlib
import logging
import re
import sys
from collections.abc import Iterator, Mapping, Set
from functools import partial
from pathlib import PurePath
from types import CellType, CodeType, FunctionType, MethodType, ModuleType

import numpy as np
from pyspark import Broadcast, SparkContext
from pyspark.errors import AnalysisException
from pyspark.ml import Model
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame, SparkSession

from foldsmith.errors import UnusableData
from foldsmith.functions.names import quoted

_PRIMITIVE_TYPES = (type(None), bool, int, float, complex, str, bytes, PurePath)
_RUNTIME_CONTEXT_TYPES = (SparkSession, SparkContext, logging.Logger)


def digest(value: object) -> str:
    """Hash a function, estimator, model, primitive value or any nested structure of these."""
    return hashlib.sha256(repr(_describe(value, ())).encode()).hexdigest()


def fingerprint(df: DataFrame) -> str:
    """Return the row count and a checksum of all values. The result is independent of file partitioning."""
    # xxhash64 skips nulls, so interleave column indices to distinguish which column is null.
    hash_args = ", ".join(
        f"{index}, {quoted(name)}" for index, name in enumerate(df.columns)
    )
    (summary,) = df.selectExpr(
        "count(*)", f"sum(xxhash64({hash_args})::decimal(28, 0))"
    ).collect()
    return "{} rows, hash {}".format(*summary)


def fingerprint_files(spark: SparkSession, pattern: str) -> str:
    """Fingerprint the paths, sizes and modification times of all files under a path, without opening them."""
    try:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(pattern)
        )
    except AnalysisException as error:
        raise UnusableData(f"cannot read {pattern}: {error}") from error
    return fingerprint(files_df.select("path", "length", "modificationTime"))


def _describe(value: object, within: tuple[int, ...]) -> object:
    """Convert a value to nested sequences of primitives. ``within`` holds ancestor object ids for cycle detection."""
    if isinstance(value, _PRIMITIVE_TYPES):
        return value
    if id(value) in within:
        return "cycle", within.index(id(value))
    recurse = partial(_describe, within=(*within, id(value)))
    if isinstance(value, DataFrame):
        return value.dtypes, fingerprint(value)
    if isinstance(value, Column):
        return _normalise_column_expr(value)
    if isinstance(value, ModuleType):
        return value.__name__
    if isinstance(value, type):
        return [
            (
                _get_qualified_name(base)
                if _is_installed(base)
                else recurse(_get_class_members(base))
            )
            for base in value.__mro__
        ]
    if isinstance(getattr(value, "identity", None), str):
        return value.identity
    if isinstance(value, Mapping):
        return sorted(
            ([recurse(key), recurse(item)] for key, item in value.items()),
            key=lambda pair: repr(pair[0]),
        )
    if isinstance(value, Set):
        return sorted(map(recurse, value), key=repr)
    if isinstance(value, (list, tuple)):
        return list(map(recurse, value))
    return recurse(type(value)), recurse(_get_object_state(value))


def _get_object_state(value: object) -> object:
    """Return the object state to hash, excluding its class."""
    if isinstance(value, CodeType):
        return value.co_code, value.co_consts, value.co_names
    if isinstance(value, FunctionType):
        closure_values = [
            cell.cell_contents for cell in value.__closure__ or () if cell != CellType()
        ]
        return (
            value.__code__,
            value.__defaults__,
            value.__kwdefaults__,
            closure_values,
            dict(_iter_referenced_globals(value)),
        )
    if isinstance(value, MethodType):
        return value.__func__, value.__self__
    if isinstance(value, partial):
        return value.func, value.args, value.keywords
    if isinstance(value, (staticmethod, classmethod, property)):
        return value.fget if isinstance(value, property) else value.__func__
    if isinstance(value, Params):
        # Skip defaults: the class determines them, except for seeds and column names that vary per process.
        explicit_params = {
            param.name: value.getOrDefault(param)
            for param in value.params
            if value.isSet(param)
        }
        return explicit_params, value.uid if isinstance(value, Model) else None
    if isinstance(value, Broadcast):
        return value.value
    if isinstance(value, _RUNTIME_CONTEXT_TYPES):
        return None
    if hasattr(value, "__array__"):
        array = np.asarray(value)
        content = (
            array.tolist()
            if array.dtype.hasobject
            else hashlib.sha256(array.tobytes()).hexdigest()
        )
        return str(array.dtype), array.shape, content
    return getattr(value, "__dict__", None) or re.sub(
        r" at 0x[0-9a-f]+", "", repr(value)
    )


def _iter_referenced_globals(function: FunctionType) -> Iterator[tuple[str, object]]:
    names = set(_iter_referenced_names(function.__code__))
    for name in names & function.__globals__.keys():
        value = function.__globals__[name]
        if isinstance(value, ModuleType) and not _is_installed(value):
            value = {
                attribute: getattr(value, attribute)
                for attribute in names & vars(value).keys()
            }
        elif (
            isinstance(value, FunctionType)
            and value.__module__ != function.__module__
            and _is_installed(value)
        ):
            value = _get_qualified_name(value)
        yield name, value


def _iter_referenced_names(code: CodeType) -> Iterator[str]:
    yield from code.co_names
    for constant in code.co_consts:
        if isinstance(constant, CodeType):
            yield from _iter_referenced_names(constant)


def _get_class_members(cls: type) -> dict[str, object]:
    """Return a class's methods and constants, excluding interpreter-managed attributes."""
    members = vars(cls).items()
    return {
        name: member
        for name, member in members
        if callable(member) or not name.startswith(("__", "_abc_"))
    }


def _get_qualified_name(obj: type | FunctionType) -> str:
    return f"{obj.__module__}.{obj.__qualname__}"


def _is_installed(obj: type | FunctionType | ModuleType) -> bool:
    module_name = obj.__name__ if isinstance(obj, ModuleType) else obj.__module__ or ""
    path_parts = PurePath(
        getattr(sys.modules.get(module_name), "__file__", None) or ""
    ).parts
    is_internal_or_stdlib = module_name.partition(".")[0] in (
        __package__,
        *sys.stdlib_module_names,
    )
    return is_internal_or_stdlib or not {
        "site-packages",
        "dist-packages",
        "pyspark.zip",
    }.isdisjoint(path_parts)


def _normalise_column_expr(column: Column) -> str:
    """Return the expression string with lambda variables renumbered, since Spark uses a session-wide counter."""
    expr = str(column)
    for index, variable in enumerate(
        re.findall(r"\b[xyz]_\d+(?=(?:, [xyz]_\d+)*\)? ->)", expr)
    ):
        expr = re.sub(rf"\b{variable}\b", f"#{index}", expr)
    return expr
