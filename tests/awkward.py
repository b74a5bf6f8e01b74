"""Small synthetic input tables that cover edge cases. All names, numbers and bad records are fake.

Values come from narrow ranges, so ties and boundary values are common. Nullable columns often
contain nulls, rows are duplicated, and each table has a hot key with about a third of its rows.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from spendline.sources.schemas import ITEM_VALUES, required_fields

MAX_AMOUNT = Decimal("9999999999999999.99")

# Dates near leap days, DST transitions, cut-offs and the closing date, with gaps between them.
HIGH_VOLUME_DATES = [
    date(2022, 3, 28),
    date(2023, 1, 28),
    date(2023, 12, 27),
    date(2024, 2, 25),
    date(2024, 3, 7),
    date(2024, 5, 27),
    date(2024, 10, 30),
    date(2024, 12, 27),
    date(2025, 2, 25),
    date(2025, 6, 26),
    date(2025, 12, 20),
    date(2025, 12, 28),
]

EDGE_CASE_NAMES = [
    None,
    "",
    "   ",
    " Alder Metals",
    "\tBirch\nTraders ",
    'Cedar, "North" \\ Polymers\\',
    "Dune\r\nElectrical\rSupply",
    "　榆树 办公用品有限责任公司",
    "　榆树 办公用品有限公司",
    "Émile 😀 Fasteners",
    "émile 😁 Fasteners",
    "#null",
    '""',
    "Fir " + "and Sons " * 40,
    "Fur " + "and Sons " * 39 + "and Son",
]

MALFORMED_FIELDS = [
    *(
        "",
        " ",
        "12 KG",
        "1,50",
        "5-",
        "+5",
        "1.234",
        ".5",
        "5.",
        "1e3",
        "٣",
        "7\n",
        "-0",
        "007",
    ),
    *("9" * 16, "9" * 17, "9" * 18, "9" * 19),
    *(
        "2023-02-29",
        "2024-02-29",
        "2024-2-3",
        "03.02.2024",
        "0000-01-01",
        "2024-01-01 00:00",
    ),
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.vendors = [f"{number:010d}" for number in range(1, 71)]
        self.materials = [
            *(
                f"{group}-PART-{n}"
                for group in ("RM", "MRO", "PKG", "ELE")
                for n in range(5)
            ),
            *(
                "RMX",
                "FORM-A",
                "rm-part-1",
                "RM-PART-1 ",
                "MRRM-O-X",
                "-",
                "",
                "Ø-😀",
                "Ø-￮",
            ),
        ]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def skewed(self, values: Sequence, hot_index: int = 0):
        return values[hot_index] if self.chance(1 / 3) else self.random.choice(values)

    def row(self, fixed: dict, **nullable: object) -> dict:
        return {
            name: None if self.chance(0.06) else v for name, v in nullable.items()
        } | fixed

    def sent(self, rows: list[dict], last_row_copies: int = 0) -> list[dict]:
        rows = [
            *rows,
            *self.random.choices(rows, k=len(rows) // 10),
            *[rows[-1]] * last_row_copies,
        ]
        return self.random.sample(rows, len(rows))

    def day(
        self, start: date | None = None, min_days: int = 0, max_days: int = 7
    ) -> date:
        return (start or self.skewed(HIGH_VOLUME_DATES, 4)) + timedelta(
            self.random.randint(min_days, max_days)
        )

    def moment(self, day: date | None) -> datetime:
        day = self.day(day, 0, 60 if self.chance(0.1) else 0)
        offset = timedelta(
            minutes=30 * self.random.randint(0, 6), microseconds=-self.chance(0.1)
        )
        return datetime.combine(day, time()) + offset

    def amount(self) -> Decimal:
        if self.chance(0.01):
            return MAX_AMOUNT
        amounts = [
            "0",
            "-400",
            "0.05",
            "97",
            "100",
            "102",
            "2500",
            "999999",
            "1250000",
            "25000000",
        ]
        return Decimal(self.skewed(amounts, 4)).quantize(Decimal("0.01"))

    def quantity(self) -> int:
        return self.random.choice([-3, 0, 1, 1, 1, 2, 2, 5, 10])

    def header(self) -> dict:
        return {
            "lifnr": self.skewed([*self.vendors[:70:6], "1", ""]),
            "ekorg": self.skewed(["0100", "0200", "(none)"]),
            "werks": self.skewed(["W1", "W2", "W3", "w1"]),
            "bsart": self.skewed(["NB", "UB", "FO", "nb"]),
            "bedat": self.day(),
            "waers": "INR",
        }

    def item(self) -> dict:
        return {
            "matnr": self.skewed(self.materials),
            "matkl": self.skewed(["RM", "MRO", "PKG", ""]),
            "menge": self.quantity(),
            "meins": "EA",
            "netpr": self.amount(),
            "netwr": self.amount(),
            "werks": self.skewed(["W1", "W2"]),
        }

    def orders(self) -> list[dict]:
        po_numbers = [f"45{number:08d}" for number in range(1, 241)]
        po_numbers += [
            "4599999990",
            "45123",
            "451234567890",
            "4500000300\n",
            "45０0000301",
            "",
        ]
        orders = [
            self.row({"ebeln": n}, **self.header(), netwr=self.amount())
            for n in po_numbers
        ]
        return [order | {"entered_at": self.moment(order["bedat"])} for order in orders]

    def items(self, orders: list[dict]) -> list[dict]:
        descriptions = [
            None,
            "",
            "steel SHEET",
            "Safety gloves",
            "carton Ø40",
            "?!",
            "bolt\n" * 500,
        ]
        item_counts = [200, 2, 2, *(self.random.randint(0, 4) for _ in orders[3:])]
        return [
            self.row(
                {"ebeln": order["ebeln"], "ebelp": f"{10 * line_number:05d}"},
                **self.item(),
                txz01=self.random.choice(descriptions),
            )
            for order, n_items in zip(orders, item_counts)
            for line_number in range(1, n_items + 1)
        ]

    def receipts(self, items: list[dict], order_dates: dict) -> list[dict]:
        receipts = []
        for i in range(900):
            item = self.skewed(items, 200)
            posting_date = self.day(
                order_dates[item["ebeln"]], -2, self.random.choice([8, 15, 30])
            )
            key = {"mblnr": f"50{i // 3:08d}", "zeile": f"{i % 3:04d}"}
            receipt = self.row(
                key | {"entered_at": self.moment(posting_date)},
                ebeln=item["ebeln"],
                ebelp="99990" if self.chance(0.03) else item["ebelp"],
                matnr=item["matnr"],
                menge=self.quantity(),
                bwart=self.random.choice(["101", "101", "101", "101", "102", "501"]),
                budat=posting_date,
                werks=item["werks"],
            )
            receipts.append(receipt)
        return receipts

    def invoices(self, orders: list[dict]) -> list[dict]:
        invoices = []
        for i in range(400):
            order = self.skewed(orders, 2)
            invoice_date = self.day(order["bedat"], -3, 20)
            key = {"belnr": f"51{i // 3:08d}", "gjahr": 2023 + i % 3}
            invoice = self.row(
                key | {"entered_at": self.moment(invoice_date)},
                ebeln=order["ebeln"],
                bldat=invoice_date,
                budat=self.day(invoice_date, 0, 2),
                netwr=self.amount(),
                waers="INR",
                bstat=self.random.choice(["", "", "A", "a"]),
                xblnr=self.random.choice(
                    ["AB-1", "ab 1", "Ab/1ß", "AB2", "ab.2", "-", "", "77"]
                ),
            )
            invoices.append(invoice)
        return invoices

    def payments(self, invoices: list[dict]) -> list[dict]:
        """Generate full payments for most invoices, then random amounts, some with no invoice."""
        notes = [
            "",
            "re-100 200",
            "RE100201/ß re.100200-9",
            "RE10020",
            "x\n" * 900 + "RE100202",
        ]
        payments = []
        for i in range(600):
            paid_in_full = i < 330
            invoice = (
                invoices[i] if paid_in_full else self.skewed([*invoices[300:], {}], -1)
            )
            payment_date = self.day(
                invoice.get("bldat"), -2, self.random.choice([10, 31, 125])
            )
            payment = self.row(
                {"payment_id": i, "entered_at": self.moment(payment_date)},
                belnr=invoice.get("belnr", "5199999999"),
                gjahr=invoice.get("gjahr", 2025),
                lifnr=self.header()["lifnr"],
                paid_on=payment_date,
                amount=invoice["netwr"] if paid_in_full else self.amount(),
                discount=Decimal(0 if paid_in_full else self.random.choice([0, 2, 3])),
                note=self.random.choice(notes),
            )
            payments.append(payment)
        return payments

    def misspelt(self, name: str) -> str:
        for _ in range(self.random.randint(0, 3)):
            pos = self.random.randint(0, len(name))
            typo = self.random.choice(["", "x", "É", " "])
            name = name[:pos] + typo + name[pos + self.chance(0.5) :]
        return name

    def vendor_master(self) -> list[dict]:
        codes = self.vendors
        # Hierarchy: a 33-node chain, a 3-node cycle with a child, a self-reference, a missing
        # parent, then a star.
        parents = [None, *codes[:32], codes[35], *codes[33:36], codes[37], "0000009999"]
        parents += [self.skewed([*codes[38:], None]) for _ in codes[len(parents) :]]
        base_names = ["Elm Office Goods Ltd.", "Oak & Ash Co", "ABCDEFGH"]
        names = EDGE_CASE_NAMES + [
            self.misspelt(self.skewed(base_names))
            for _ in codes[len(EDGE_CASE_NAMES) :]
        ]
        edge_case_ids = ["", " ", "TX 1", "tx1", "ß1", "SS1"]

        def make_identifier(number: int) -> str:
            return self.random.choice(edge_case_ids) if number > 20 else f"id {number}"

        return [
            self.row(
                {"lifnr": code, "name": names[i], "parent_lifnr": parents[i]},
                tax_no=make_identifier(i // 2),
                bank_acct=make_identifier((i + 1) // 2),
            )
            for i, code in enumerate(codes)
        ]

    def extract_line(self, record_id: int, tables: dict) -> dict:
        table = self.random.choice(["ekko", "ekpo", "mseg", "rbkp"])
        document = self.random.choice(tables[table])
        values = (document[field.name] for field in required_fields(table))
        fields = ["" if value is None else str(value) for value in values]
        if self.chance(0.7):
            fields[self.random.randrange(len(fields))] = self.random.choice(
                MALFORMED_FIELDS
            )
        if self.chance(0.1):
            fields = self.random.choice([fields[:-1], [*fields, ""], []])
        doc_table = (
            self.random.choice([table.upper(), "trailer"])
            if self.chance(0.05)
            else table
        )
        return self.row(
            {"record_id": record_id, "doc_table": doc_table}, payload="|".join(fields)
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    choice = gen.random.choice
    orders = gen.orders()
    items = gen.items(orders)
    po_numbers = [order["ebeln"] for order in orders]
    changed_items = [*items[200::4], {"ebeln": "4500000002", "ebelp": "77770"}]
    sequence_numbers = [*range(1, 60), 123456789]
    tables = {
        "ekko": [order for i, order in enumerate(orders) if i < 3 or gen.chance(0.88)],
        "ekpo": items,
        "mseg": gen.sent(
            gen.receipts(items, {o["ebeln"]: o["bedat"] for o in orders}), 40
        ),
        "rbkp": gen.sent(gen.invoices(orders), 10),
        "lfa1": gen.vendor_master(),
        "mara": [
            gen.row(
                {"matnr": matnr},
                price_lo=choice([0, 97, 100]),
                price_hi=choice([97, 102, 2500]),
            )
            for matnr in gen.materials[:-3]
        ],
        "order_drafts": [
            gen.row({"draft_id": n * 37 % 101}, **gen.header()) for n in range(90)
        ],
        "draft_lines": gen.sent(
            [
                gen.row(
                    {"line_id": n * 7 % 307, "draft_id": gen.skewed(range(105))},
                    **gen.item(),
                )
                for n in range(300)
            ]
        ),
        "deliveries": gen.sent(
            [
                gen.row(
                    {"doc_seq": n},
                    ebeln=gen.skewed(po_numbers),
                    lead_days=choice([-2, 0, 7, 40]),
                )
                for n in sequence_numbers
            ]
        ),
        "billings": gen.sent(
            [
                gen.row(
                    {"doc_seq": n},
                    ebeln=gen.skewed(po_numbers, 1),
                    lag_days=choice([0, 3]),
                    factor=Decimal(choice(["0.5000", "0.9701", "1.1000", "-0.1000"])),
                    bstat=choice(["", "A"]),
                )
                for n in sequence_numbers
            ]
        ),
    }
    changes = []
    for change_id in range(400):
        item, values = gen.skewed(changed_items), gen.item()
        fixed = {
            "change_id": change_id,
            "changed_at": gen.moment(None),
            "op": choice("IUUUDd"),
        }
        fixed |= {"ebeln": item["ebeln"], "ebelp": item["ebelp"]}
        changes.append(gen.row(fixed, **{name: values[name] for name in ITEM_VALUES}))
    tables["ekpo_changes"] = gen.sent(changes)
    tables["extract_lines"] = gen.sent(
        [gen.extract_line(n, tables) for n in range(900)]
    )
    invoices = list(
        {(row["belnr"], row["gjahr"]): row for row in tables["rbkp"]}.values()
    )
    for invoice in invoices[::6]:
        invoice["xblnr"] = choice(
            ["RE-100200", "re100201", "RE 1002009", "100202", "10020"]
        )
    tables["payments"] = gen.sent(gen.payments(invoices), 40)
    tables["payment_terms"] = [
        gen.row(
            {"lifnr": code},
            net_days=choice([0, 10, 30]),
            discount_days=choice([0, 10, 400]),
            discount_pct=Decimal(choice(["0", "2.5", "10"])),
        )
        for code in gen.vendors[:60]
    ]
    return tables
