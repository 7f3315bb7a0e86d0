"""Generate a snapshot of edge-case test data. All of it, including corrupted text, is synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.frames import schema_of
from tallyhouse.queries.snapshot import TABLE_SCHEMAS

BANK_IDS = [
    "B1",
    "B2",
    "B3",
    "B4",
    "B5",
    "B6",
    "B7",
    "b1",
    "B1 ",
    "BÑ1",
    'B"8,',
    "B\n9",
]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "\u00a0B1",
    "B1\t",
    "\u2003B2\u3000",
    "BN\u03031",
    "BN1",
    "X" * 51,
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "inf",
        "12d",
        "1,000",
        "\u0661\u0662",
        ".",
        "1e",
        "-5",
        "0",
        "-0.00",
    ),
    *(
        "0.004",
        "0.005",
        "0.015",
        "0.125",
        "2.675",
        "1000000",
        "1000000.001",
        "999999.995",
        "1e400",
    ),
    *("+7", "7.", ".5", "1.25e3", "125E-2", " 10.00\n", "010", "10", "10.000"),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "soon",
        "2025-02-29",
        "2025-09-31",
        "2025-09-01 24:00:00",
        "0000-01-01",
        "2025-9-1",
    ),
    *(
        "2025-09-01 12:00",
        "2025-09-01T12:00:00Z",
        "2025-09-30 23:59:59",
        "2025-10-01",
        "2024-02-29",
    ),
    *("1969-12-31 23:59:59", "1970-01-01", "\u00a02025-09-25 ", "2025-09-25T00:00:00"),
]
VALID_TYPES = ["TRANSFER", "DEPOSIT", "WITHDRAWAL", "PAYMENT"]
EDGE_CASE_TYPES = [
    None,
    "",
    "deposit",
    "PAYMENT ",
    "UNKNOWN",
    "DÉPÔT",
    'a"b\\',
    "\U0001f4b8",
]
DESCRIPTIONS = ["sent to kin", "wages", "cash machine", "groceries"]
EDGE_CASE_DESCRIPTIONS = [
    None,
    "",
    'said "hi", left',
    "two\r\nlines",
    "back\\",
    '"',
    "long " * 2000,
]
TIMESTAMPS = [datetime(2025, month, 1, 6, tzinfo=UTC) for month in (1, 9, 10)]
TIMESTAMPS += [datetime(2025, 8, 31, 23, 59, second, tzinfo=UTC) for second in (58, 59)]


def write_snapshot(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given rows as a Parquet snapshot. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema_of(columns))
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, in random order."""
    rng = _RandomDataGenerator(seed)
    daily_aggregates = _generate_daily_aggregates(rng)
    tables = {
        "raw_transactions": _generate_transactions(rng, 1500),
        "daily_feed": _generate_feed(rng),
        "upload_files": _generate_uploads(rng),
        "bank_profiles": _generate_profiles(rng),
        "profile_submissions": _generate_submissions(rng),
        "daily_bank_aggregates": daily_aggregates,
        "transaction_anomalies": _generate_anomalies(rng, daily_aggregates),
        "data_quality_log": _generate_quality_log(rng, daily_aggregates),
        "monthly_bank_summary": [
            {"bank_id": bank_id, "summary_year": year, "summary_month": month}
            for bank_id in BANK_IDS[::2]
            for year, month in [(2024, 8), (2025, 8), (2025, 9), (2025, 13)]
        ],
    }
    for name, rows in tables.items():
        for index, row in enumerate(rows):
            row.setdefault(schema_of(TABLE_SCHEMAS[name]).names[0], 7 * index - 20)
        rng.shuffle(rows)
    return tables


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def money(self, upper_bound):
        return Decimal(self.randrange(upper_bound * 100)) / 100


def _generate_transactions(rng, count):
    rows = []
    for index in range(count):
        type_index = rng.randrange(4)
        day = date(2025, 9, 30) - timedelta(
            rng.choice([0, 1, 2, 7, 8, 20, 21, 30, 31, 40])
        )
        amount = rng.choice([f"{rng.lognormvariate(4, 1.5):.2f}", "10.00", "10.01"])
        row = {
            "transaction_id": rng.mostly(f"T{index}", [None, "", "\t", "T1", " T1"]),
            "bank_id": rng.mostly(
                rng.choice(BANK_IDS[:1] * 8 + BANK_IDS), EDGE_CASE_IDS
            ),
            "customer_id": rng.mostly(f"C{rng.randrange(30)}", [*EDGE_CASE_IDS, "c1"]),
            "transaction_type": rng.mostly(VALID_TYPES[type_index], EDGE_CASE_TYPES),
            "amount": rng.mostly(amount, EDGE_CASE_AMOUNTS, 0.2),
            "transaction_date": rng.mostly(
                f"{day} 0{rng.randrange(3)}:00:00", EDGE_CASE_DATES
            ),
            "description": rng.mostly(DESCRIPTIONS[type_index], EDGE_CASE_DESCRIPTIONS),
        }
        if rows and rng.random() < 0.15:
            row = rng.choice(rows) | {"transaction_id": row["transaction_id"]}
        rows.append(row)
    return rows


def _generate_feed(rng):
    rows = []
    for offset in (-3, 0, 1, 3, 4, 5, 9, 14, 17):
        file_date = date(2025, 9, 27) + timedelta(offset)
        for row in _generate_transactions(rng, 150):
            day = file_date + timedelta(rng.mostly(0, [-400, -3, -2, -1, 1, 2], 0.4))
            row["file_date"] = file_date
            row["transaction_date"] = rng.mostly(
                str(day), [None, "", f" {day}T23:59:59"]
            )
            row["created_at"] = rng.mostly(
                f"{day} 0{rng.randrange(3)}:59:59", [None, ""]
            )
            rows.append(row)
        valid_row = rows[-1] | {"bank_id": "B1", "customer_id": "C1", "amount": "1"}
        invalid_overrides = {
            1: {"transaction_date": " "},
            5: {"created_at": "2025-13-01"},
        }
        rows.append(
            valid_row
            | invalid_overrides.get(offset, {"amount": None, "created_at": "never"})
        )
    return rows


def _generate_uploads(rng):
    csv_texts = [
        "",
        "\n\r\n",
        "amount",
        'transaction_id,bank_id,customer_id,amount,transaction_date\n""',
    ]
    for _ in range(25):
        header = list(_generate_transactions(rng, 1)[0])
        rng.shuffle(header)
        header = rng.mostly(
            header, [header[1:], [*header, "extra"], [*header, "amount"]], 0.5
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for row in _generate_transactions(rng, rng.choice([0, 1, 60])):
            fields = [row.pop(name, "other") for name in header]
            writer.writerow(rng.mostly(fields, [[], fields[:3], [*fields, ""], [" "]]))
        csv_texts.append(
            rng.mostly(buffer.getvalue(), [buffer.getvalue().rstrip("\r\n")], 0.3)
        )
    return [{"file_name": "upload.csv", "csv_text": text} for text in csv_texts]


def _generate_profiles(rng):
    names = [
        "Digital Heritage",
        'The "Heritage", Ltd',
        "digital",
        "Crédit",
        "Crédit",
        "",
    ]
    size_multipliers = [None, *map(Decimal, ["0", "1", "1.01", "1.5", "1.51", "-1"])]
    return [
        {
            "bank_id": bank_id,
            "bank_name": names[index % len(names)],
            "bank_type": rng.choice([None, "Online"]),
            "is_active": [True, None, False][index % 3],
            "risk_rating": rng.choice([None, "Low", "High"]),
            "size_multiplier": size_multipliers[index % len(size_multipliers)],
            "volatility": rng.choice([None, Decimal("0.125")]),
            "created_at": rng.choice([None, TIMESTAMPS[0]]),
            "updated_at": rng.choice([None, *TIMESTAMPS]),
        }
        for index, bank_id in enumerate([*BANK_IDS[:6], *BANK_IDS[9:], "IDLE"])
    ]


def _generate_submissions(rng):
    return [
        {
            "submitted_at": rng.choice(TIMESTAMPS),
            "bank_id": rng.choice(BANK_IDS + EDGE_CASE_IDS + ["\U0001f3e6" * 50]),
            "bank_name": rng.mostly(f"Bank {index}", [None, "", "n" * 200, "n" * 201]),
            "bank_type": rng.mostly(None, ["Online", "online", "Online "], 0.3),
            "headquarters_city": rng.mostly(None, ["Kisumu", "c" * 101], 0.2),
            "headquarters_country": rng.mostly(None, ["", "c" * 101], 0.2),
            "total_assets": rng.mostly(
                None, [Decimal(10**18 - 1), Decimal(-(10**18))], 0.3
            ),
            "employee_count": rng.choice([None, index]),
            "is_active": rng.choice([None, True, False]),
            "risk_rating": rng.mostly(None, ["High", "Severe"], 0.3),
            "regulatory_tier": rng.mostly(None, ["Tier3", ""], 0.2),
        }
        for index in range(90)
    ]


def _generate_daily_aggregates(rng):
    volume_generators = [
        lambda days_ago: rng.mostly(
            rng.money(900), [Decimal(10**10), Decimal(0), Decimal(-40)]
        ),
        lambda days_ago: rng.money(50) * (30 if days_ago == 1 else 1),
        lambda days_ago: Decimal(rng.choice([1, 1, 1, 1, 2])) / 100,
        lambda days_ago: Decimal("500.05"),
        lambda days_ago: Decimal("500.05"),
        lambda days_ago: Decimal(0),
    ]
    rows = []
    for index, bank_id in enumerate(BANK_IDS):
        day_offsets = [*range(70), *range(270, 280), 500] if index < 11 else [1]
        for days_ago in day_offsets:
            if days_ago == 20 or days_ago > 9 and rng.random() < 0.15:
                continue
            optional_fields = {
                "avg_transaction_value": rng.money(20),
                "unique_customers": rng.choice([0, 1, 2, 8, 180]),
                "data_quality_score": Decimal(
                    rng.choice(["80", "79.95", "80.05", "95", "74.25"])
                ),
                "processed_at": TIMESTAMPS[2]
                - timedelta(days_ago - rng.mostly(0, [5, 60], 0.2)),
                "transaction_type_breakdown": rng.choice(
                    [
                        "{}",
                        "{'A': 0}",
                        "{'A': 2, 'a ': 1, 'A': 3}",
                        "{'x: 1, y': 4, '': 5, 'B':6}",
                    ]
                ),
            }
            rows.append(
                {
                    "bank_id": bank_id,
                    "transaction_date": date(2025, 10, 1) - timedelta(days_ago),
                    "total_volume": volume_generators[index % len(volume_generators)](
                        days_ago
                    ),
                    "transaction_count": rng.randrange(5) if index != 5 else 0,
                    **{
                        k: rng.mostly(v, [None])
                        for k, v in optional_fields.items()
                        if index != 4
                    },
                }
            )
    return rows


def _generate_anomalies(rng, daily_aggregates):
    today_aggregates = [
        row for row in daily_aggregates if row["transaction_date"] == date(2025, 9, 30)
    ]
    return [
        {
            "bank_id": row["bank_id"],
            "transaction_date": row["transaction_date"],
            "anomaly_type": rng.mostly(
                "statistical_outlier", ["data_quality_issue", "other"], 0.2
            ),
            "anomaly_severity": rng.choice([None, "MEDIUM", "HIGH"]),
            "actual_value": rng.choice([None, rng.money(99)]),
            "z_score": rng.choice([None, rng.money(9)]),
            "anomaly_description": rng.choice([None, "first", "second"]),
            "is_investigated": rng.choice([None, True, False]),
            "investigation_notes": rng.choice([None, "called\nthe bank"]),
            "resolved_at": rng.choice(
                [None, TIMESTAMPS[2] + timedelta(seconds=rng.uniform(0, 9e4))]
            ),
            "detected_at": rng.choice([None, *TIMESTAMPS]),
            "is_false_positive": rng.choice([None, True, False]),
        }
        for row in rng.choices(
            rng.sample(daily_aggregates, 90) + today_aggregates, k=300
        )
    ]


def _generate_quality_log(rng, daily_aggregates):
    return [
        {
            "processing_date": row["transaction_date"],
            "bank_id": rng.mostly(row["bank_id"], [None, "GONE"], 0.2),
            "total_records_processed": rng.choice([None, 3, 2**31 - 1]),
            "valid_records": rng.choice([None, 2]),
            "run_status": rng.choice([None, "FAILED"]),
        }
        for row in rng.choices(rng.sample(daily_aggregates, 40), k=80)
    ]
