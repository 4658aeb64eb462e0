"""Small test tables sampled from edge-case values. All data is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from metricloom.operators.orders import ORDER_TIMESTAMP_COLUMNS

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r",
    "\\N",
    "#x",
    "Ж",
    "～",
    "😀",
)

# Boundaries of the periods that jobs use, plus a timestamp in New York's spring DST gap.
EDGE_CASE_TIMESTAMPS = (
    "1969-12-31 23:59:59.5",
    "1970-01-01 00:00",
    "2025-02-28 23:59:59.999999",
    "2025-03-01 00:00",
    "2025-03-09 02:30",
    "2025-03-21 00:00",
    "2025-03-27 23:59:59.999999",
    "2025-03-28 00:00",
    "2025-04-03 23:59:59.999999",
    "2025-04-04 00:00",
    "2025-05-19 00:00",
    "2025-05-21 23:59:59.999999",
    "2025-05-22 00:00",
    "2025-05-22 18:59:59.999999",
    "2025-05-22 19:00",
    "2031-01-01 00:00",
)

# Sampling windows for the remaining timestamps, as (start, duration in hours).
ACTIVITY_WINDOWS = (
    ("2025-03-01", 1980),
    ("2025-03-21", 336),
    ("2025-05-20", 48),
    ("2025-05-22 15:00", 4),
)

UNPARSEABLE_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2018-02-30 10:00:00",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00:60",
    "2018-01-01T10:00:00",
    "2018-1-1 10:00:00",
    "2018-01-01",
    " 2018-01-01 10:00:00",
    "2018-01-01 10:00:00\n",
    "2018-01-01 10:00:00.5",
    "２０１８-01-01 10:00:00",
)


def make_edge_case_tables(seed: int, size: int = 300) -> dict[str, list[dict]]:
    draw = random.Random(seed)
    tables = (
        _make_log_tables(draw, size)
        | _make_school_tables(draw, size)
        | _make_shop_tables(draw, size)
        | _make_domain_and_sales_tables(draw, size)
    )
    for table, rows in tables.items():
        if table not in ("shop_customers", "shop_orders"):
            rows.extend(draw.choices(rows, k=len(rows) // 10))
    return tables


def _rows(draw: random.Random, size: int, **column_values) -> list[dict]:
    return [
        {name: draw.choice(values) for name, values in column_values.items()}
        for _ in range(size)
    ]


def _make_nullable_decimals(*amounts: str) -> list[Decimal | None]:
    return [None, *map(Decimal, amounts)]


def _make_log_tables(draw: random.Random, size: int) -> dict[str, list[dict]]:
    user_ids = [*range(-3, 40), 2**63 - 1, -(2**63), *[7] * 20]
    attributes = {
        "age": (None, -1, 9, 10, 250),
        "gender": (None, 0, 1),
        "os": (None, "", "iOS", "ios", "unknown", "～", "😀"),
        "city": (None, "", "Ørby", "Ørby", "ørby "),
    }
    actions = ("view", "view", "view", "like", "like", "View", "like ", "share")
    feed = _rows(
        draw,
        5 * size,
        user_id=user_ids,
        post_id=(1, 2),
        action=actions,
        exp_group=(None, -1, 0, 1, 1, 2, 2),
        **attributes,
    )
    messages = _rows(
        draw,
        2 * size,
        user_id=user_ids,
        receiver_id=(None, 99, *user_ids),
        **attributes,
    )
    for row in feed + messages:
        start, hours = draw.choice(ACTIVITY_WINDOWS)
        row["time"] = datetime.fromisoformat(start) + timedelta(
            minutes=draw.randrange(60 * hours)
        )
        if draw.random() < 0.15:
            row["time"] = datetime.fromisoformat(draw.choice(EDGE_CASE_TIMESTAMPS))
        sent_at = row["time"] if row["time"].year == 2025 else datetime(2025, 3, 2)
        row["loaded_at"] = sent_at + timedelta(
            minutes=draw.choice((-20, 0, 0, 1, 15, 30, 1500, 9000))
        )
    return {"feed_actions": feed, "message_actions": messages}


def _make_school_tables(draw: random.Random, size: int) -> dict[str, list[dict]]:
    student_ids = (None, *range(-1, 60))
    variants = (None, "", "A", "A", "B", "B", "B", "a", "B ", "А", "A;B")
    subjects = (None, "", "Math", "Math", "math", "Math ", 'a;"b"')
    revenues = _make_nullable_decimals(
        "0", "-10.10", "10.10", "0.01", "199", "9999999.99"
    )
    timestamps = (None, datetime(2024, 9, 30, 23, 59, 59), datetime(2024, 10, 1))
    return {
        "stud_groups": _rows(draw, size // 4, id=student_ids, grp=variants),
        "stud_groups_add": _rows(
            draw,
            size // 8,
            student=student_ids,
            test_grp=variants,
            file_no=(-1, 2, 3, 10),
        ),
        "active_studs": _rows(draw, size // 4, student_id=student_ids),
        "stud_checks": _rows(
            draw, size // 5, student_id=student_ids, rev=revenues, subject=subjects
        ),
        "peas": _rows(
            draw,
            3 * size,
            st_id=range(20),
            correct=(None, True, True, False),
            subject=subjects,
            attempted_at=timestamps,
        ),
    }


def _make_shop_tables(draw: random.Random, size: int) -> dict[str, list[dict]]:
    statuses = (
        *["delivered"] * 12,
        "canceled",
        "canceled",
        "shipped",
        "Delivered",
        "",
        None,
    )
    customer_unique_ids = (
        *EDGE_CASE_TEXTS,
        *(f"person {i}" for i in range(size // 4)),
        *["reseller"] * 20,
    )
    orders = []
    for i in range(size):
        purchased_at = datetime(2017, 6, 1) + timedelta(
            hours=12 * draw.randrange(-60, 1000)
        )
        order = {
            "order_id": f"order, {i}",
            "customer_id": f"record {draw.randrange(size + 20)}",
            "order_status": draw.choice(statuses),
        }
        for step, column in enumerate(ORDER_TIMESTAMP_COLUMNS):
            offset_seconds = (
                draw.choice((-1, 0, 86399, 86400, 86400 * 3, 86400 * 9)) if step else 0
            )
            valid_timestamp = str(purchased_at + timedelta(seconds=offset_seconds))
            order[column] = (
                valid_timestamp
                if draw.random() < 0.9
                else draw.choice(UNPARSEABLE_TIMESTAMPS)
            )
        orders.append(order)
    customers = [
        {
            "customer_id": f"record {i}",
            "customer_unique_id": draw.choice(customer_unique_ids),
        }
        for i in range(size)
    ]
    items = _rows(
        draw,
        size,
        order_id=["unknown", *(order["order_id"] for order in orders)],
        product_id=("", "p"),
        seller_id=EDGE_CASE_TEXTS,
        shipping_limit_date=("2018-03-11 02:30:00", *UNPARSEABLE_TIMESTAMPS),
        price=_make_nullable_decimals("0", "0.10", "19.99"),
        freight_value=_make_nullable_decimals("5"),
    )
    return {"shop_orders": orders, "shop_customers": customers, "shop_items": items}


def _make_domain_and_sales_tables(
    draw: random.Random, size: int
) -> dict[str, list[dict]]:
    ranks = (
        "1",
        "01",
        "2",
        "3",
        "40",
        "9" * 18,
        "9" * 19,
        "",
        "-1",
        " 1",
        "1\n",
        "٣",
        '"1"',
    )
    names = (
        "a",
        "A",
        "b",
        "",
        "x,y",
        '"q"',
        "lumora",
        "lumora-test",
        "lumora😀test",
        "😀" * 30,
    )
    tlds = (
        "",
        ".",
        ".test",
        ".test ",
        ".test\r",
        "\ntest",
        *(f".z{n}" for n in range(12)),
    )
    lines = [
        f"{draw.choice(ranks)},{draw.choice(names)}{draw.choice(tlds)}"
        for _ in range(size)
    ]
    sales_amounts = _make_nullable_decimals(*["0", "0.50", "1", "1.01"] * 4)
    sales = _rows(
        draw,
        size,
        **dict.fromkeys(("name", "platform", "genre", "publisher"), EDGE_CASE_TEXTS),
        **dict.fromkeys(
            ("na_sales", "eu_sales", "jp_sales", "global_sales"), sales_amounts
        ),
        year=(None, *[2008] * 20, *range(1990, 2008)),
    )
    return {
        "domain_lines": [
            {"line": line} for line in (*lines, *EDGE_CASE_TEXTS, "rank,domain", ",")
        ],
        "game_sales": sales,
    }
