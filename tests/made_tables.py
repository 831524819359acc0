"""Small versions of the standard tables for tests. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldsmith.learners import LEARNERS

NAN, INF = float("nan"), float("inf")
EDGE_CASE_IDS = [
    None,
    "",
    "007",
    "7",
    "a",
    "A",
    "a ",
    " a",
    'say "hi", twice',
    "店舗ｺｽﾄ",
    "café",
    "😀",
    "ｚ",
    "10",
    "9",
    "7",
]
_INT_COLUMNS = {"repeat_no", "fold", "pred_class", "family_no", "f_flat", "f_month"}


def write_tables(folder: Path) -> None:
    rng = random.Random(7)
    tables = {
        "binary_train": _make_two_class_rows(rng, 420, first_id=1000),
        "binary_test": [
            {"memo": "text", **dict(reversed(row.items()))}
            for row in _make_two_class_rows(rng, 240, 5000)
        ],
        "unlabelled_rows": _make_unlabelled_rows(rng),
        "multi_rows": _make_five_class_rows(rng),
        "csv_files": _make_csv_files(rng),
        "run_manifest": _make_run_manifest(),
        "fold_scores": _make_fold_scores(rng),
        "fold_importances": _make_fold_importances(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "search_log": _make_search_log(rng),
        "genomes": _make_genomes(rng),
        "param_space": _make_param_space(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(_typed(pa.Table.from_pylist(rows)), folder / f"{name}.parquet")


def _typed(table: pa.Table) -> pa.Table:
    def get_target_field(field: pa.Field) -> pa.Field:
        if field.name in _INT_COLUMNS or (
            field.name == "true_class" and field.type == pa.int64()
        ):
            return field.with_type(pa.int32())
        return field.with_type(pa.list_(pa.int32())) if field.name == "bits" else field

    return table.cast(pa.schema(map(get_target_field, table.schema)))


def _random_timestamp(
    rng: random.Random, first_day: int = 1, days: int = 28
) -> datetime:
    return datetime(2024, 3, first_day, tzinfo=timezone.utc) + timedelta(
        seconds=rng.randrange(days * 86400)
    )


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases, probability: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)


def _make_two_class_rows(rng: random.Random, n_rows: int, first_id: int) -> list[dict]:
    rows = []
    for i in range(n_rows):
        x_linear = rng.gauss(0, 1)
        x_quadratic = rng.gauss(0, 1)
        logit = 2.2 * x_linear + 1.6 * x_quadratic**2 - 2.4
        rows.append(
            {
                "row_id": first_id + 3 * i,
                "sample_id": (
                    EDGE_CASE_IDS[i]
                    if i < len(EDGE_CASE_IDS)
                    else f"{first_id + i:08d}"
                ),
                "f_x2": _maybe_inject_edge_case(
                    rng, x_linear, [None, NAN, INF, -INF], 0.03
                ),
                "f_x10": x_quadratic,
                "f_noise": rng.uniform(0, 500),
                "f_twice": 2 * x_linear,
                "f_month": 202301 + rng.randrange(12),
                "f_flat": 3,
                "true_class": _maybe_inject_edge_case(
                    rng,
                    int(rng.random() < 1 / (1 + np.exp(-logit))),
                    [None, -1, 9],
                    0.03,
                ),
            }
        )
    return rows + [{**row, "row_id": row["row_id"] + 1} for row in rows[20:26]]


def _make_unlabelled_rows(rng: random.Random) -> list[dict]:
    rows = _make_two_class_rows(rng, 120, first_id=9000)
    for row in rows:
        del row["true_class"]
        row.update(
            file_name=rng.choice(["big.csv", "big.csv", "Big.csv", "in/受付 1.csv"]),
            sent_at=_random_timestamp(rng),
        )
    rows[30].update(file_name="single.csv", f_x2=0.5)
    return _add_duplicates(rng, rows)


def _make_five_class_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(560):
        label = rng.choices(range(5), [35, 25, 20, 12, 8])[0]
        rows.append(
            {
                "row_id": i,
                "file_role": _maybe_inject_edge_case(
                    rng, "train" if i % 3 else "test", ["Train", "other"], 0.02
                ),
                "sample_id": EDGE_CASE_IDS[i] if i < len(EDGE_CASE_IDS) else f"m{i}",
                "true_class": _maybe_inject_edge_case(
                    rng, float(label), [None, NAN, 1.5, -1.0, 99.0], 0.04
                ),
                "f_width": _maybe_inject_edge_case(
                    rng,
                    rng.gauss(100 + 3 * np.cos(1.25 * label), 1),
                    [None, NAN, INF],
                    0.02,
                ),
                "f_mass": rng.gauss(30 * np.sin(1.25 * label), 10),
                "f_noise": rng.random(),
                "f_flat": 7,
            }
        )
    return rows


def _make_csv_files(rng: random.Random) -> list[dict]:
    def make_csv_text(columns: list[str], n_rows: int, line_sep: str = "\n") -> str:
        lines = [",".join(f'"{name}"' if "," in name else name for name in columns)]
        for _ in range(n_rows):
            label = rng.randrange(2)
            fields = {name: f"{rng.gauss(3 * label, 1):.2f}" for name in columns}
            fields["rate"] = _maybe_inject_edge_case(
                rng,
                fields.get("rate"),
                ["NA", "inf", '"1,204"', "", " 1", "1e1", '"2."', "１"],
            )
            fields["番号"] = _maybe_inject_edge_case(
                rng, f"{rng.randrange(999):05d}", ['"a, ""b"""', "", '""']
            )
            fields["y"] = _maybe_inject_edge_case(
                rng, rng.choice([f"{label}", f"{label}.0"]), ["", "yes", "0.5"]
            )
            line = ",".join(fields[name] for name in columns)
            lines.append(
                _maybe_inject_edge_case(
                    rng, line, ["", "1,2", line + ",", lines[0], lines[-1]]
                )
            )
        return line_sep.join(lines) + rng.choice(["", line_sep])

    base_columns = ["rate", "番号", "pull, peak", "Rate", "y"]
    files = [
        ("in/a_train.csv", ""),
        (
            "in/a_train.csv",
            "\N{BYTE ORDER MARK}" + make_csv_text(base_columns, 60, "\r\n"),
        ),
        ("in/a_train.csv", make_csv_text(base_columns[::-1], 60)),
        ("in/a_train.csv", make_csv_text(base_columns, 0)),
        ("in/a_test.csv", make_csv_text([*base_columns, "extra"], 50)),
        ("in/a_test.csv", make_csv_text(base_columns[1:], 5)),
        ("in/a_test.csv", make_csv_text(base_columns[:-1], 5)),
        ("in/b.v2_test.csv", make_csv_text(base_columns[:-1], 9)),
        ("in/flat.csv", "番号,rate,y\n1,2,1\n2,3,1\n"),
        ("in/unlisted.csv", make_csv_text(base_columns, 4)),
    ]
    return [
        {
            "file_id": file_id,
            "data_path": path,
            "csv_text": content,
            "sent_at": _random_timestamp(rng, days=2),
        }
        for file_id, (path, content) in enumerate([*files, files[2]])
    ]


def _make_run_manifest() -> list[dict]:
    rf_params = "n_estimators=5,max_features=0.9,max_depth=3,min_samples_split=4,n_jobs=-1,min_samples_leaf=2"
    runs = [
        ("a_train", "a_test", "logistic", "0", "2,0,2"),
        ("a_train", "a_test", "logistic", "C=x,random_state=1,verbose,C=2.5e-1=3", "1"),
        ("a_train", "a_train", "rf", f"{rf_params},random_state=1", "3"),
        ("a_train", "a_test", "rf", f"{rf_params}, random_state=1", "0, 1"),
        ("a_train", "a_test", "logistic", "C=,random_state=high", ""),
        ("a_train", "a_test", "lnsvm", None, "99999999999999999999"),
        ("a_train", "a_test", "RF", None, None),
        ("a_train", "b.v2_test", "svm", None, "0,1"),
        ("flat", "flat", "logistic", None, "0"),
        ("gone", "a_test", "xgb", "0", "0"),
    ]
    return [
        {
            "run_id": run_id,
            "train_path": f"in/{train}.csv",
            "test_path": f"in/{test}.csv",
            "id_col": "番号",
            "target_col": "y",
            "learner": learner,
            "param_text": params,
            "cols_text": cols,
        }
        for run_id, (train, test, learner, params, cols) in enumerate(runs, 1)
    ]


def _make_fold_scores(rng: random.Random) -> list[dict]:
    runs = [
        ("a", "rf", 2),
        ("a", "svm", 2),
        ("a_ga_rf", "rf", 2),
        ("a_ga_rf", "svm", 2),
    ]
    runs += [("多値/b", "rf", 4), ("", "x", 3)]
    rows = []
    for run_idx, (dataset, learner, n_classes) in enumerate(runs):
        for repeat_no in range(3):
            for i, sample_id in enumerate([*EDGE_CASE_IDS, *map(str, range(100, 120))]):
                label = 0 if run_idx == 3 else i % n_classes
                weights = [
                    rng.randrange(1, 6) + 4 * (class_idx == label)
                    for class_idx in range(n_classes)
                ]
                probs = [round(weight / sum(weights), 2) for weight in weights]
                edge_case_probs = [
                    None,
                    [],
                    [0.5],
                    [None, 0.5],
                    [0.5, NAN],
                    [0.2, 1.5],
                    [*probs, 0.0],
                ]
                rows.append(
                    {
                        "dataset": dataset,
                        "learner": learner,
                        "repeat_no": repeat_no,
                        "fold": rng.randrange(3),
                        "sample_id": sample_id,
                        "true_class": _maybe_inject_edge_case(
                            rng, label, [None, 9], 0.03
                        ),
                        "pred_class": _maybe_inject_edge_case(
                            rng, int(np.argmax(probs)), [None, 0, 1], 0.2
                        ),
                        "probs": _maybe_inject_edge_case(
                            rng, probs, edge_case_probs, 0.1
                        ),
                        "written_at": _random_timestamp(
                            rng, first_day=1 + 5 * (run_idx % 3), days=9
                        ),
                    }
                )
    return _add_duplicates(rng, rows)


def _make_fold_importances(rng: random.Random) -> list[dict]:
    base_importances = {
        "intercept": 2.0,
        "age": 0.3,
        "Age": 5e-5,
        "zero": 0.0,
        "面積, 大": -0.2,
        "void": None,
        "patchy": 0.1,
    }
    rows = [
        {
            "dataset": dataset,
            "learner": "logistic",
            "repeat_no": repeat_no,
            "fold": fold,
            "feature": feature,
            "importance": _maybe_inject_edge_case(
                rng,
                importance and importance * rng.uniform(0.5, 1.5),
                [None, NAN, INF],
                0.1,
            ),
        }
        for dataset, n_repeats in [("a", 11), ("b/c", 1)]
        for repeat_no in range(n_repeats)
        for fold in range(2)
        for feature, importance in base_importances.items()
        if (feature, repeat_no, fold) != ("patchy", 1, 0)
    ]
    return _add_duplicates(rng, rows)


def _make_holdout_scores(rng: random.Random) -> list[dict]:
    boundary_values = [
        float(np.nextafter(step / 20, direction))
        for step in range(21)
        for direction in (-1, step / 20, 2)
    ]
    files = [
        (
            "out/1",
            "a_RFprob.csv",
            lambda label: round(min(1, rng.random() * 0.7 + 0.3 * label), 1),
        ),
        ("out/1", "B_prob.csv.prob.csv", lambda label: rng.choice(boundary_values)),
        ("out/1", "解約 %2F=x" * 30, lambda label: rng.random()),
        ("", "_constant", lambda label: 0.01),
        ("out/2", "one_class", lambda label: rng.random()),
    ]
    ids = [
        *EDGE_CASE_IDS,
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#1",
        "null",
        '"',
        "¥",
        "\ttab",
        "?",
    ]
    rows = []
    for folder, file_name, score_fn in files:
        for i in range(90):
            label = 0 if file_name == "one_class" else rng.randrange(2)
            rows.append(
                {
                    "folder": folder,
                    "file_name": file_name,
                    "sample_id": ids[i % len(ids)],
                    "true_class": _maybe_inject_edge_case(rng, label, [None, -1]),
                    "prob_1": _maybe_inject_edge_case(
                        rng,
                        float(score_fn(label)),
                        [None, NAN, -0.2, -0.0, 1.7, INF, -INF],
                        0.1,
                    ),
                    "written_at": _random_timestamp(rng),
                }
            )
    rows[0].update(sample_id=None, true_class=None, prob_1=None)
    return _add_duplicates(rng, rows)


def _make_search_log(rng: random.Random) -> list[dict]:
    noise_lines = [
        "",
        "worker restarted",
        "self.fit : 0.9 ",
        "self.fit : 0.9\n",
        "Score : 1",
    ]
    noise_lines += ["=== generation", "score : 2"]
    rows = []
    for search_id in range(4):
        lines = []
        for restart in range(3):
            lines += (
                [f"=== ga seed : {restart % 2} ==="]
                if (search_id, restart) != (1, 0)
                else []
            )
            for generation in range(3):
                values = [
                    "nan",
                    "9e-05",
                    "1.",
                    "-.5",
                    f"{rng.random():.3f}",
                    f"{rng.random():.3f}",
                ]
                lines += [
                    f"self.fit : {rng.choice(values)}" for _ in range(rng.randrange(5))
                ]
                lines += [
                    f"=== generation : {generation} ===",
                    f"score : {'nan' if search_id == 2 else rng.choice(['9e-05', '0.8', '0.80', '0.25'])}",
                    "gene : [1, 0]",
                    f"cols : {rng.choices(range(12), k=rng.randrange(4))}",
                    f"params : {{'C': {rng.random()}, 'random_state': 1}}",
                ]
        for line_no, line in enumerate(lines[:-1], 1):
            if rng.random() > 0.03:
                text = _maybe_inject_edge_case(rng, line, noise_lines)
                logged_at = _random_timestamp(rng, days=1)
                rows.append(
                    {
                        "search_id": search_id,
                        "line_no": line_no,
                        "line_text": text,
                        "logged_at": logged_at,
                    }
                )
    return _add_duplicates(rng, rows)


def _make_genomes(rng: random.Random) -> list[dict]:
    populations = [
        ("logistic", 301, 12, 1, False),
        ("rf", 40, 2, 3, True),
        ("svm", 1, 4, 0, False),
    ]
    populations += [
        ("svm", 30, 2, 0, True),
        ("xgb", 60, 9, 8, False),
        ("other", 2, 3, 1, False),
    ]
    rows = []
    for population_id, (learner, size, n_bits, n_reals, has_offspring) in enumerate(
        populations
    ):
        for i in range(size):
            rows.append(
                {
                    "genome_id": len(rows),
                    "population_id": population_id,
                    "learner": learner,
                    "family_no": (
                        _maybe_inject_edge_case(rng, i // 4, [None, 0], 0.2)
                        if has_offspring
                        else None
                    ),
                    "is_child": has_offspring and i % 2 == 0,
                    "bits": [rng.randrange(2) for _ in range(n_bits)],
                    "reals": [
                        rng.choice([0.0, 0.999]) if has_offspring else rng.random()
                        for _ in range(n_reals)
                    ],
                    "fitness": (
                        NAN
                        if learner == "other"
                        else _maybe_inject_edge_case(
                            rng, rng.randrange(5) / 5, [None, NAN], 0.4
                        )
                    ),
                }
            )
    return rows


def _make_param_space() -> list[dict]:
    entries = [
        (name, entry) for name, learner in LEARNERS.items() for entry in learner.space
    ]
    return [
        {
            "param_id": param_id,
            "learner": learner,
            "param_name": name,
            "kind": kind,
            "low": 1.0 * low,
            "high": 1.0 * high,
        }
        for param_id, (learner, (name, kind, low, high)) in enumerate(entries)
    ]
