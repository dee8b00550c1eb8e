"""Generate a small random shop dataset with nulls, duplicates, ties and business-rule boundary values.

All names, contact details and addresses are synthetic test data.
"""

import random
from datetime import timedelta

from tests.support import at

# Timestamps cluster around period starts, a year boundary and the start of daylight saving time.
BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "2023-03-01",
        "2024-01-01",
        "2024-03-01",
        "2024-06-30",
        "2025-03-09 02:00",
        "2025-04-01",
        "2025-05-01",
        *["2025-05-31"] * 3,
        *["2025-06-29"] * 3,
        *["2025-06-30"] * 3,
    )
]
OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 15, 30, 60, 75, 600, 1440, -1440, -10080, -43200)
]
JITTERS = [timedelta(microseconds=microseconds) for microseconds in (0, 0, 0, 1, -1)]

CUSTOMER_IDS = [*range(-1, 22), *[1] * 12, *[2, 3, 4] * 3, 2**40]
LAPSED_CUSTOMER_IDS = range(5, 11)
PRODUCT_IDS = [*range(1, 19), *[1, 2, 3] * 4, 2**40]
EMAILS = ["a@b.c", " A@B.c ", "a@bcd", "a@b@c", "a@bc", "", "\tÉ@ü.example"]
EMAILS += [f"user{n}@shop.example" for n in range(40)]
PHONES = [
    "(999) 000-0001",
    "999.000.0001",
    "n/a",
    "12345",
    *(f"+1 999 000 01{n:02d}" for n in range(60)),
]
AMOUNTS = [
    "0",
    "-1",
    "0.004",
    "0.005",
    "19.995",
    "20",
    "50",
    "999",
    "2500",
    "5000",
    "-6000",
    "99999999.995",
]
STATUSES = ["Delivered", "Pending", "pending ", ""]
CSV_FIELDS = (
    [
        "1",
        "-7",
        '"8"',
        "",
        "007",
        "9223372036854775807",
        "9223372036854775808",
        " 1",
        "1.0",
    ],
    ["5", "6", "", '""', "guest"],
    ["2025-06-01 10:00:00"] * 4
    + [
        '"2025-03-09 02:30:00"',
        "",
        "2025-02-30 00:00:00",
        "2025-06-01 24:00:00",
        "2025-06-01",
    ],
    ["Shipped", " padded ", '"a,b"', '"say ""hi"""', '""""', '""', ""]
    + ['a"b', '"open', '"a" ', "back\\slash", "#é", "a,b"],
    [
        "1.5",
        "-2",
        "0.00005",
        '"3.25"',
        "",
        "9999999999.99994",
        "9999999999.99995",
        "1e3",
        '"1,000"',
        "NaN",
    ],
)


def generate_messy_shop(seed):
    """Return rows for all fourteen tables, keyed by table name."""
    rng = random.Random(seed)

    def pick(values, null_rate=0.07):
        return None if rng.random() < null_rate else rng.choice(values)

    def pick_timestamp(null_rate=0.05, base_times=BASE_TIMESTAMPS):
        return pick(
            [rng.choice(base_times) + rng.choice(OFFSETS) + rng.choice(JITTERS)],
            null_rate,
        )

    def make_table(count, make_row, duplicate_rate=0.1):
        rows = [make_row(row_id) for row_id in range(count)]
        rows += rng.choices(rows, k=int(count * duplicate_rate))
        rng.shuffle(rows)
        return rows

    def make_customer(_):
        names = (
            pick(["Ana", " ana ", "Anna", "Ánä", "\tBo"]),
            pick(["Lee", "LEA", "Li", "李𝒳", "Leeson"]),
        )
        address = (
            pick([" 1 Way ", "1 Way", '2\r\n"A",']),
            pick(["Ville"]),
            pick(["North"]),
            pick([7, 1234]),
        )
        country = pick(
            ["United Isles", "United Isles", "united isles", "Unitedia", "Elsewhere"]
        )
        return (
            pick(sorted(set(CUSTOMER_IDS))[:-3]),
            *names,
            pick(EMAILS),
            pick(PHONES),
            *address,
            country,
            pick_timestamp(),
        )

    def make_order_fields():
        customer_id = pick(CUSTOMER_IDS)
        return (
            customer_id,
            pick_timestamp(
                base_times=(
                    BASE_TIMESTAMPS[:2]
                    if customer_id in LAPSED_CUSTOMER_IDS
                    else BASE_TIMESTAMPS
                )
            ),
            pick(STATUSES),
            pick(AMOUNTS),
        )

    def make_order_change(row_id):
        return (
            row_id,
            rng.choice([*range(195, 220), *[200] * 12]),
            pick_timestamp(0),
            rng.choice("IUUDd"),
            *make_order_fields(),
        )

    def make_product(_):
        return (
            pick([*range(1, 19), 2**40]),
            pick(["Mug", "Pot"]),
            pick(["Home", "home", "Toys"]),
        )

    def make_order_item(_):
        return (
            pick(range(200)),
            pick(PRODUCT_IDS),
            pick([1, 1, 2, 5, 0, -1]),
            pick(["0", "10", "19.99", "20", "250"]),
        )

    def make_archived_sale(_):
        float_values = [
            0.0,
            10.0,
            20.0,
            1.005,
            2.675,
            -0.125,
            99999999.995,
            1e19,
            float("nan"),
            float("inf"),
        ]
        sale_date = pick(["2021-03-05", "2022-03-31", "2022-12-31", "2023-03-01"])
        amounts = (pick([1, 2, 2**31]), pick(float_values), pick(float_values))
        year_month = (pick([2019, 2021, 2022, 2023]), pick([3, 12, 13]))
        return (
            pick(range(170, 260)),
            pick(CUSTOMER_IDS, 0.2),
            sale_date,
            pick(PRODUCT_IDS),
            *amounts,
            *year_month,
        )

    def make_login(row_id):
        ip_address = pick(
            [*(f"192.0.2.{n}" for n in range(5)), " 192.0.2.1", f"198.51.100.{row_id}"]
        )
        device = pick([f"d{rng.randrange(900)}"])
        return (
            row_id,
            pick(CUSTOMER_IDS),
            pick_timestamp(),
            ip_address,
            device,
            pick([True, True, False]),
        )

    def make_interaction():
        channel = pick(["Email", "Web", "App", "SMS", "email"])
        return (
            pick(["i1", "i2"]),
            pick_timestamp(),
            channel,
            pick([*["Opened", "Clicked"] * 12, "Unsubscribed", "clicked"]),
        )

    def make_response(_):
        interactions = [
            pick([make_interaction(), make_interaction(), (None,) * 4])
            for _ in range(rng.randrange(5))
        ]
        record = (
            pick(CUSTOMER_IDS),
            pick(["C1", "C2", "c1"]),
            pick([(1, None), (2, 0)]),
        )
        return (*record, pick([interactions + interactions[:1]]))

    def make_ticket(_):
        text = pick(["", " late parcel ", 'a "quoted"\\ line\r\nbreak 🙂'])
        issue = (
            pick(["Open", "Resolved", "open", "Closed"]),
            pick(["Billing", "Delivery"], 0.3),
            pick(["Low"]),
            text,
        )
        return (
            pick(["", *(f"T{n}" for n in range(70))]),
            pick(CUSTOMER_IDS),
            pick_timestamp(),
            pick([issue]),
            pick_timestamp(0.3),
        )

    def make_usage_event(row_id):
        feature = pick(["view", "view", "cart", "checkout", "View", "help"])
        return (
            row_id,
            pick(CUSTOMER_IDS),
            pick_timestamp(),
            pick(["Web"], 0.4),
            feature,
            pick(PRODUCT_IDS),
        )

    def make_csv_line(row_id):
        line = ",".join(map(rng.choice, CSV_FIELDS))
        edge_case_lines = [
            "",
            " ",
            ",,,,",
            line[:9],
            line + "\r",
            "order_id,customer_id,order_date,status,total_amount",
        ]
        return (
            row_id,
            rng.choice(["a.csv", "007", "_é c/d=%.csv", ""]),
            rng.choice([line] * 30 + edge_case_lines),
        )

    return {
        "shop_customers": make_table(34, make_customer),
        "products": make_table(26, make_product),
        "shop_orders": make_table(
            260, lambda _: (pick(range(10, 210)), *make_order_fields())
        ),
        "order_items": make_table(1200, make_order_item),
        "sales_archive": make_table(150, make_archived_sale),
        "login_history": make_table(400, make_login),
        "campaign_responses": make_table(90, make_response),
        "support_tickets": make_table(90, make_ticket),
        "usage_history": make_table(700, make_usage_event),
        "order_changes": make_table(150, make_order_change),
        "order_csv_lines": make_table(1500, make_csv_line, duplicate_rate=0),
        "fraud_reviews": make_table(
            50,
            lambda row_id: (
                row_id,
                rng.choice(CUSTOMER_IDS),
                pick_timestamp(0),
                pick([True, *[False] * 9]),
            ),
            duplicate_rate=0,
        ),
        "campaign_sends": make_table(
            90,
            lambda _: (pick(CUSTOMER_IDS), pick(["C1", "C2", "c1"]), pick_timestamp()),
        ),
        "campaign_holdouts": make_table(
            200,
            lambda _: (
                pick(CUSTOMER_IDS),
                pick([f"C{n}" for n in range(9)]),
                pick_timestamp(),
                pick([True, False]),
            ),
        ),
    }
