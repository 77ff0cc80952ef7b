"""Generate a small test registry covering a wide range of edge cases.

All records, including their malformed values, are synthetic.
"""

import random
import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortscope.registry import DATES, FLAGS

TEXT_COLUMNS = [
    *["entidad_res", "municipio_res", "sector", "tipo_paciente", "sexo", "edad"],
    *DATES,
    *FLAGS,
    "observaciones",
]

_BLANKS = [None, "", " "]
_EDGE_CASE_AGES = (
    "0|120|121|-1|-0|045|45.|.5|39.99|40.01|4,5|45 años|1e2|1.2.3|30-39|-|.|４５".split(
        "|"
    )
)
_EDGE_CASE_DATES = (
    "9999-99-99|0000-00-00|0000-01-01|2021-02-29|2020-02-29|13/5/2021|2/30/2022|3/5/21|2021-3-5"
    "| 2021-03-05|2021-03-05 |2021-03-05 10:00:00|44213|03/05/2021|２０２１-03-05|1/1/1800"
).split("|")
_EDGE_CASE_FLAGS = (
    "si| Si |01|1.0|1.00|1.01|no|2.0|002|97|98|99|0|S|SÍ|sí|\xa0SI|１|1\t|?".split("|")
)
_EDGE_CASE_LEVELS = [
    "it's",
    'a"b',
    "back\\slash",
    "${x}",
    "ñ",
    "Z",
    "z",
    "😀",
    "￮",
    "a,b;c|d",
]


def write_edge_case_registry(output_dir: Path, parameters_from: Path) -> None:
    rng = random.Random(11)
    for name in ["code_catalog", "preset_centres", "preset_modes", "nation"]:
        shutil.copyfile(
            parameters_from / f"{name}.parquet", output_dir / f"{name}.parquet"
        )

    def write(name: str, rows: list[dict], **types: pa.DataType) -> None:
        rng.shuffle(rows)
        schema = pa.schema(
            {column: types.get(column, pa.string()) for column in rows[0]}
        )
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)

    long_type = pa.int64()
    int_type = pa.int32()
    timestamp_type = pa.timestamp("us", "UTC")
    record_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-100, 5000), 598)]
    duplicate_record = _make_record(rng)
    records = [
        {"id_registro": n, **(duplicate_record if n % 3 == 0 else _make_record(rng))}
        for n in record_ids
    ]
    write("case_records", records, id_registro=long_type)
    write(
        "case_updates",
        _make_updates(rng, record_ids),
        update_id=long_type,
        id_registro=long_type,
        updated_at=timestamp_type,
        received_at=timestamp_type,
    )
    write(
        "extract_lines", _make_extract_lines(rng), file_id=long_type, line_no=long_type
    )
    write(
        "embeddings",
        _make_vectors(rng),
        vec_id=long_type,
        embedding=pa.list_(pa.float32()),
        label=int_type,
    )
    customers = [
        {
            "c_custkey": n,
            "c_nationkey": rng.choice([None, 99, *range(6)]),
            "c_mktsegment": rng.choice([None, *_EDGE_CASE_LEVELS[:4]]),
        }
        for n in range(40)
    ]
    write("customer", customers, c_custkey=long_type, c_nationkey=int_type)
    orders = [
        {
            "o_orderkey": n,
            "o_custkey": rng.choice([None, 7, rng.randrange(50)]),
            "o_orderstatus": rng.choice([None, "", "O", "F"]),
            "o_orderpriority": rng.choice([None, "LOW", "low"]),
        }
        for n in range(400)
    ]
    write("orders", orders, o_orderkey=long_type, o_custkey=long_type)


def _make_record(rng: random.Random) -> dict:
    def maybe_corrupt(value: str, edge_cases: list[str]) -> str | None:
        return value if rng.random() < 0.75 else rng.choice(edge_cases + _BLANKS)

    def format_date(day: date) -> str:
        return rng.choice([day.isoformat(), f"{day.month}/{day.day}/{day.year}"])

    if rng.random() < 0.02:
        return dict.fromkeys(TEXT_COLUMNS)
    onset = date(2021, 1, 1) + timedelta(rng.randrange(900))
    admission = onset + timedelta(rng.choice([-1, 400, 401, *range(20)]))
    death = admission + timedelta(rng.choice([-31, -30, 400, 401, *range(9)]))
    values = [
        maybe_corrupt(rng.choice("112"), _EDGE_CASE_LEVELS),
        maybe_corrupt(str(rng.randrange(30)), _EDGE_CASE_LEVELS),
        rng.choice([None] * 60 + ["4"]),
        maybe_corrupt("1", []),
        maybe_corrupt(rng.choice("12"), ["f", " M", "Mujer", "99", "X"]),
        maybe_corrupt(str(rng.randrange(30, 52)), _EDGE_CASE_AGES),
        maybe_corrupt(format_date(onset), _EDGE_CASE_DATES),
        maybe_corrupt(format_date(admission), _EDGE_CASE_DATES),
        rng.choice([format_date(death), maybe_corrupt("9999-99-99", _EDGE_CASE_DATES)]),
        *(maybe_corrupt(rng.choice("1222"), _EDGE_CASE_FLAGS) for _ in FLAGS),
        rng.choice([None, 'said "no"; a,b|c\td', "x," * 15_000]),
    ]
    return dict(zip(TEXT_COLUMNS, values, strict=True)) | {"asma": None}


def _make_updates(rng: random.Random, record_ids: list[int]) -> list[dict]:
    start = datetime(2022, 1, 1, tzinfo=UTC)
    updates = [
        {
            "update_id": n - 5,
            "id_registro": rng.choice(
                [
                    None,
                    record_ids[5],
                    record_ids[5],
                    rng.choice(record_ids),
                    9000 + n // 3,
                ]
            ),
            "updated_at": rng.choice(
                [None, *(start + timedelta(hours=3 * h) for h in range(20))]
            ),
            "received_at": start + timedelta(days=rng.randrange(400)),
            **_make_record(rng),
        }
        for n in range(240)
    ]
    updates[0]["updated_at"] = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    return updates + rng.sample(updates, 30) + [updates[1]] * 130


def _make_extract_lines(rng: random.Random) -> list[dict]:
    def make_file_lines(
        delimiter: str, columns: list[str], header_format: str, n_records: int
    ) -> list[str]:
        def format_field(value: object) -> str:
            text = "" if value is None else str(value)
            if delimiter in text or '"' in text or rng.random() < 0.2:
                return '"' + text.replace('"', '""') + '"'
            return text

        header = delimiter.join(
            header_format.format(column.upper()) for column in columns
        )
        lines = [header]
        for _ in range(n_records):
            record_id = rng.choice(
                [rng.randrange(10**12), "007", "9" * 19, "-4", " 5", None]
            )
            record = {"id_registro": record_id, **_make_record(rng)}
            fields = [format_field(record.pop(column, "second")) for column in columns]
            edge_case_lines = [
                "",
                " \t ",
                header,
                lines[-1],
                delimiter * 3,
                delimiter.join(fields[:2]),
            ]
            lines.append(delimiter.join(fields + rng.choice([[], [], ["surplus"]])))
            lines += [rng.choice(edge_case_lines)] if rng.random() < 0.2 else []
        return lines

    all_columns = ["id_registro", *TEXT_COLUMNS]
    bom_file_lines = make_file_lines(
        ";", rng.sample(all_columns, len(all_columns)), '"{}"', 60
    )
    files = [
        make_file_lines(",", all_columns, "{}", 150),
        ["\ufeff" + bom_file_lines[0], *bom_file_lines[1:]],
        make_file_lines("\t", all_columns[::-1], " {} ", 50),
        make_file_lines("|", ["edad", "sexo", "edad", *DATES], "{}", 30),
        make_file_lines(
            ",", ["obesidad", "hipertension", "diabetes", "sexo"], '"{}"', 40
        ),
        make_file_lines(";", ["edad", "sexo"], "{}", 10),
        make_file_lines(",", all_columns, "{}", 0),
        ["edad,Edad,ÉDAD", "1,2,3"],
        ["", "1", "2.5"],
        ["\ufeff"],
        ['"a,b,c";d;"unclosed;e'],
        [
            "small,big,huge,real,day,mixed,,small,padded",
            "-2147483648,2147483648,9223372036854775808,1e-3,2020-02-29,2021-01-01,,x, 1",
            '+0000000000007,-9223372036854775808,1,"-.5",2021-12-31,5,"",,2',
        ],
    ]
    return [
        {
            "file_id": file_idx * 10**11 - 1,
            "line_no": line_idx * 3 - 4,
            "line_text": line,
        }
        for file_idx, lines in enumerate(files)
        for line_idx, line in enumerate(lines)
    ]


def _make_vectors(rng: random.Random) -> list[dict]:
    def sample_vector(label: int) -> list[float]:
        return [0.1, *(rng.gauss(label * (dim % 3), 1 + dim / 30) for dim in range(63))]

    labelled = [
        (sample_vector(label), label) for label in rng.choices([-1, 0, 3], k=120)
    ]
    invalid_vectors = [
        [*sample_vector(0)[:63], value]
        for value in [None, float("nan"), float("inf"), -float("inf")]
    ]
    labelled += [
        (vector, 5)
        for vector in [
            None,
            [],
            sample_vector(0)[:63],
            [*sample_vector(0), 1.0],
            *invalid_vectors,
        ]
    ]
    labelled += [(sample_vector(1), None), (sample_vector(2), 9), *[labelled[0]] * 60]
    return [
        {"vec_id": n, "embedding": vector, "label": label}
        for n, (vector, label) in enumerate(labelled)
    ]
