"""Small synthetic test tables that cover the edge cases allowed by the source contracts.

They include nulls in every optional column, ties, exact duplicates, corrections that move and cancel lines, ids
that differ only in case, whitespace or Unicode normalization, an invoice that spans several pages of line numbers,
timestamps inside a daylight-saving gap and deliberately malformed JSON.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from basketlake.contracts import contract

EDGE_CASE_CODES = [
    "9",
    "10",
    "010",
    "a",
    "A",
    "a ",
    "",
    "é",
    "é",
    "￮",
    "\U0001f4e6",
    "it's",
]
PRODUCTS = [*EDGE_CASE_CODES, *map(str, range(100, 190))]
CUSTOMERS = ["", "007", "7", "c", "C", "ñ", *(f"C{number}" for number in range(24))]
BUYERS = CUSTOMERS[:-3]
RECIPIENTS = ["", "007", *(f"D{number}" for number in range(150))]
CURSOR = datetime(2025, 9, 15, 23)
CURSORS = {
    "lake_main": CURSOR,
    "new": None,
    "twin": CURSOR,
    "ahead": datetime(2040, 1, 1),
    "gap": datetime(2025, 3, 9, 2, 29, 59, 500),
}
RUNS = [
    ("007", datetime(2024, 6, 1, 3)),
    ("1e3", datetime(2024, 12, 16, 3)),
    ("a b=c", datetime(2025, 3, 9, 2, 30)),
    ("run-4", datetime(2025, 7, 1)),
    ("run-5", datetime(2025, 9, 16, 3)),
]
BOUNDARY_DAYS = [
    date(2025, 3, 9),
    date(2025, 9, 15),
    date(2025, 7, 1),
    date(2025, 6, 30),
    date(2024, 12, 25),
]

# Field name -> edge-case values to inject into otherwise valid delivered records.
EDGE_CASE_FIELDS = {
    "nu_item_factura": [" 12 ", "+3", "diez", 1.5, None, "", True],
    "fc_movimiento": [
        "2026-02-30",
        "2026-1-5",
        " 2026-01-05 ",
        "",
        20260105,
        "2026-01-05T10:00:00",
    ],
    "ts_movimiento": [
        "2026-01-05T23:30:00-05:00",
        "2026-01-05T00:10:00.25+05:30",
        "2026-03-08T02:30:00Z",
        "2026-01-05",
        " ",
        "2026-01-05T25:00:00",
    ],
    "vr_venta_soles_sin_flete": [
        "1,5",
        "1e3",
        " -.5 ",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        False,
        [1],
        10**19,
    ],
    "nu_factura": [None],
    "cd_solicitante": ["C1 "],
    "cd_numero_material": ["unknown"],
    "cd_destinatario_mercancia": [600],
    "nu_item_doc_ventas": ["10"],
    "NU_FACTURA": ["other case"],
    "extra": ["x" * 5000],
}


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    generator = _TableGenerator(seed)
    versions = generator.versions()
    clients = [generator.client(key) for key in CUSTOMERS]
    products = [generator.product(key) for key in PRODUCTS]
    retired_product = {"cd_numero_material": "retired", "cd_jerarquia_productos": "H"}
    return {
        "ventas": generator.with_repeats(versions),
        "ventas_bronze": generator.with_repeats(generator.history(versions)),
        "clientes": clients,
        "destinatarios": [
            generator.party("cd_destinatario_mercancia", key) for key in RECIPIENTS
        ],
        "productos": products,
        "jerarquia": [generator.hierarchy(key) for key in [*PRODUCTS, "unsold"]],
        "clientes_bronze": generator.snapshots("clientes", clients, generator.client),
        "productos_bronze": generator.snapshots(
            "productos", [*products, retired_product], generator.recoded_product
        ),
        "cursores": [
            {
                "pipeline_name": name,
                "last_processed_at": cursor,
                "updated_at": datetime(2025, 1, 1),
            }
            for name, cursor in CURSORS.items()
        ],
        "feriados_json": holiday_files(),
        "ventas_json": generator.deliveries(),
    }


class _TableGenerator(random.Random):
    def sometimes(self, value, null_rate: float = 0.06):
        return None if self.random() < null_rate else value

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 15)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def party(self, key_column: str, key: str) -> dict:
        return {
            key_column: key,
            "nm_nombre_1": self.sometimes(f"Name {key}"),
            "ds_ciudad": self.sometimes(self.choice(["Lima", "lima"])),
            "cd_region": self.sometimes(self.choice(["N", "S", ""]), 0.2),
            "ds_direccion": self.sometimes("Line one\nline two"),
            "cd_latitud": self.choice([0.0, -12.5, float("nan"), None]),
            "cd_cnpj": self.choice(
                [None, "", "shared", f"T{self.randrange(60)}", f"U{key}", f"V{key}"]
            ),
        }

    def client(self, key: str) -> dict:
        return self.party("cd_numero_cliente", key)

    def product(self, key: str) -> dict:
        return {
            "cd_numero_material": key,
            "ds_texto_breve_material": self.sometimes(f"Text {key}", 0.2),
            "cd_grupo_mercancias": self.sometimes("G1"),
            "ct_peso_bruto": self.choice([1.5, float("nan"), None]),
            "cd_jerarquia_productos": self.sometimes(f"H{key}"),
        }

    def recoded_product(self, key: str) -> dict:
        return self.product(key) | {"cd_jerarquia_productos": self.sometimes("X", 0.5)}

    def hierarchy(self, key: str) -> dict:
        path = f"{self.randrange(3)}{self.randrange(2)}{self.randrange(2)}"
        return {
            "cd_numero_material": key,
            "cd_jerarquia_completa": self.sometimes(f"H{key}"),
            "ds_jerarquia_nivel_1": self.sometimes(f"Category {path[0]}"),
            **{
                f"cd_jerarquia_nivel_{depth}": self.sometimes(path[:depth], 0.1)
                for depth in (1, 2, 3)
            },
        }

    def amount(self) -> Decimal | None:
        (cents,) = self.choices(
            [self.randrange(1, 99999), 500, 0, -250], [70, 26, 2, 2]
        )
        return self.sometimes(Decimal(cents) / 100)

    def line(
        self, invoice_id: str, item: int, day: date, customer: str, product: str
    ) -> dict:
        posted_at = datetime.combine(day, time()) + timedelta(
            hours=self.choice([23, 23, 2.5, 47, -1, 900])
        )
        (recipient_offset,) = self.choices([0, 1, 5], [70, 29, 1])
        return {
            "nu_factura": invoice_id,
            "nu_item_factura": item,
            "fc_movimiento": self.sometimes(day, 0.04),
            "ts_movimiento": self.sometimes(posted_at, 0.02),
            "cd_solicitante": self.sometimes(
                customer if self.random() < 0.95 else self.choice(BUYERS)
            ),
            "cd_destinatario_mercancia": self.sometimes(
                RECIPIENTS[CUSTOMERS.index(customer) * 5 + recipient_offset]
            ),
            "cd_numero_material": self.sometimes(product),
            "cd_oficina_ventas": self.sometimes(self.choice(["O1", ""]), 0.2),
            "cd_zona_ventas": self.sometimes("Z1"),
            "cd_canal_distribucion": self.sometimes(
                self.choice(["10", "10", "20", ""])
            ),
            "ct_facturada_signo": self.amount(),
            "vr_neto_factura_posicion_signo": self.amount(),
            "vr_venta_soles_sin_flete": self.amount(),
        }

    def invoice(self, number: int) -> list[dict]:
        """Generate one invoice's lines and their corrections. Invoice 7 contains every product."""
        invoice_id = ["", "f1", "F1 "][number] if number < 3 else f"F{number}"
        customer = self.choice(BUYERS)
        day = (
            self.choice(BOUNDARY_DAYS)
            if self.random() < 0.3
            else date(2023, 12, 1) + timedelta(self.randrange(770))
        )
        preferred_products = PRODUCTS[number % 7 * 5 :][:8]
        products = [
            self.choice(preferred_products if self.random() < 0.75 else PRODUCTS)
            for _ in range(self.randrange(1, 7))
        ]
        rows = []
        for line_index, product in enumerate(
            PRODUCTS + preferred_products if number == 7 else products
        ):
            rows.append(self.line(invoice_id, line_index * 500, day, customer, product))
            while self.random() < 0.15:
                correction_day = day + timedelta(self.randrange(1, 400))
                corrected_product = self.choice(
                    [product, self.choice(preferred_products)]
                )
                overrides = self.choice(
                    [{}, {"fc_movimiento": day}, {"ct_facturada_signo": Decimal(0)}]
                )
                rows.append(
                    self.line(
                        invoice_id,
                        line_index * 500,
                        correction_day,
                        customer,
                        corrected_product,
                    )
                    | overrides
                )
        return rows

    def versions(self) -> list[dict]:
        rows = [row for number in range(320) for row in self.invoice(number)]
        return list(
            {
                (row["nu_factura"], row["nu_item_factura"], row["ts_movimiento"]): row
                for row in rows
            }.values()
        )

    def history(self, versions: list[dict]) -> list[dict]:
        """Generate Bronze rows for most versions up to the cursor and a few after it, some ingested twice or stale."""
        bronze_rows = [
            _with_lineage(
                (
                    row
                    if self.random() < 0.93
                    else row | {"vr_venta_soles_sin_flete": self.amount()}
                ),
                "ventas",
                run_index,
            )
            for row in versions
            if (row["ts_movimiento"] or CURSOR) <= CURSOR or self.random() < 0.1
            for run_index in self.sample(
                range(len(RUNS)), self.choices([0, 1, 2], [5, 80, 15])[0]
            )
        ]
        purged_row = self.line("purged", 1, date(2024, 2, 29), "C1", "9") | {
            "ts_movimiento": datetime(2024, 3, 1)
        }
        orphan_overrides = {
            "ts_movimiento": datetime(2024, 2, 29),
            "cd_solicitante": "C1 ",
            "cd_numero_material": "gone",
        }
        return [
            *bronze_rows,
            _with_lineage(purged_row, "ventas", 1),
            _with_lineage(purged_row | orphan_overrides, "ventas", 4),
        ]

    def snapshots(
        self,
        table: str,
        current_rows: list[dict],
        make_changed_row: Callable[[str], dict],
    ) -> list[dict]:
        (key_column,) = contract("source", table).key
        rows = [
            _with_lineage(
                row if self.random() < 0.75 else make_changed_row(row[key_column]),
                table,
                run_index,
            )
            for run_index in range(4)
            for row in current_rows
            if self.random() < 0.85
        ]
        return self.with_repeats(rows)

    def deliveries(self) -> list[dict]:
        day = date(2026, 1, 5)
        null_row = dict.fromkeys(contract("source", "ventas").columns)
        records = [
            null_row
            | self.line(
                f"N{number // 4}",
                number,
                day,
                BUYERS[number // 4 % 27],
                self.choice(PRODUCTS[:30]),
            )
            for number in range(240)
        ]
        records += [
            self.choice(records) | {name: value}
            for name, values in EDGE_CASE_FIELDS.items()
            for value in values
        ]
        records.append(
            {
                name: value
                for name, value in records[0].items()
                if name != "cd_zona_ventas"
            }
        )
        payloads = [json.dumps(record, default=_to_json_value) for record in records]
        valid_json = payloads[0]
        payloads += [
            None,
            "",
            "{}",
            "null",
            "[]",
            "7",
            f"[{valid_json}]",
            valid_json[:-1],
            valid_json + " x",
            valid_json * 2,
            *payloads[:5],
        ]
        return [
            {
                "record_id": record_id,
                "file_name": f"file_{record_id % 4}",
                "received_at": datetime(2026, 1, 6, record_id % 24),
                "payload": payload,
            }
            for record_id, payload in enumerate(self.sample(payloads, len(payloads)))
        ]


def _to_json_value(value: Decimal | date) -> float | str:
    return float(value) if isinstance(value, Decimal) else value.isoformat()


def _with_lineage(row: dict, table: str, run_index: int) -> dict:
    run_id, ingested_at = RUNS[run_index]
    return row | {
        "_ingested_at": ingested_at,
        "_pipeline_run_id": run_id,
        "_source_system": "erp",
        "_source_table": table,
        "_extract_type": "incremental" if run_index else "full",
        "ingestion_date": ingested_at.date() if run_index % 3 else None,
    }


def holiday_files() -> list[dict]:
    christmas = {
        "date": "2024-12-25",
        "localName": "Navidad",
        "name": "Christmas",
        "countryCode": "PE",
        "global": True,
    }
    payloads = {
        ("PE", 2019): [
            {"date": "2019-01-01", "name": "Before any sale", "localName": "Antes"}
        ],
        ("PE", 2024): [
            christmas,
            christmas | {"localName": "Repeat"},
            christmas
            | {"name": "Other", "localName": "Añadido", "counties": ["b", "a"]},
        ],
        ("PE", 2025): [
            christmas | {"localName": "Later file"},
            {"date": "2025-07-01", "name": "No local name", "counties": []},
            {
                "date": "2025-06-30",
                "name": "Mistyped",
                "localName": 5,
                "global": "yes",
                "counties": "x",
                "extra": {},
            },
            {"date": "2025-03-09", "name": "", "localName": "", "counties": None},
        ],
        ("XA", 2024): [christmas],
        ("XB", 2020): [],
        ("XB", 2021): christmas,
        ("XB", 2022): [christmas, {"date": "2022-02-30", "name": "Impossible"}],
        ("XB", 2023): [christmas, {"date": "2023-1-1", "name": "Short"}],
        ("XB", 2024): [christmas, {"date": "2024-01-01", "name": None}],
        ("XB", 2025): [christmas, 7],
    }
    raw_payloads = {
        key: json.dumps(payload, ensure_ascii=key[1] % 2 == 0)
        for key, payload in payloads.items()
    }
    valid_json = raw_payloads["XA", 2024]
    raw_payloads |= {
        ("XC", 2020): None,
        ("XC", 2021): "",
        ("XC", 2022): valid_json[:-9],
        ("XC", 2023): valid_json + "x",
    }
    return [
        {
            "file_name": f"holidays_{country}_{year}.json",
            "country_code": country,
            "holiday_year": year,
            "payload": payload,
        }
        for (country, year), payload in raw_payloads.items()
    ]
