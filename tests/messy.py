"""Generate random test tables with many edge cases. All data is synthetic."""

import math
import random
from datetime import datetime, timedelta

from aquagrade.rules import ANOMALY_CODES
from tests.building import TableBuilder

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "NA",
    '"NA"',
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "#hash",
    "µg/L 💧",
)
EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -9999.0,
    1.2e-9,
    9e9,
    0.1 + 0.2,
    1e22,
)

# Hyphens and NA cause composite key collisions: g + x-ec vs. g-x + ec, and NA vs. null.
_CHAR_IDS = ("ec", "ec", "ec", "do", "do", "x-ec", "NA", None)
_SUBMISSIONS = (
    "0050",
    "0050",
    "0050",
    "0050-x",
    "01",
    "02",
    "03",
    "04",
    "NA",
    None,
    "～",
    "💧",
)
_OTHER_STATUSES = ("Final",) * 6 + (None, "preliminary", " Preliminary", "Prelımınary")
_MALFORMED_REVIEW_GRADES = (None, "", " a ", "e", "\tA", "D", "AB")
_FLAG_TYPES = tuple(
    flag_type for flag_types in ANOMALY_CODES.values() for flag_type in flag_types
)
_DATES = (
    "8/3/2019",
    "08/13/2019 10:30",
    "2/29/2020",
    "12/31/20190",
    "1/1/0001",
    "10/10/1582",
)
_INVALID_DATES = (
    "2/29/2019",
    "13/1/2019",
    "1/1/0000",
    "1/1/19",
    " 8/3/2019",
    "٨/٣/٢٠١٩",
    "",
)
_TABLES_WITH_DUPLICATES = (
    "memberships",
    "anomalies",
    "result_changes",
    "review_returns",
    "activity_uploads",
)

# 02:30 on this date falls in the daylight saving time (DST) gap of North American time zones.
_START_TIME = datetime(2020, 3, 8, 2, 30)


class _RandomValueGenerator(random.Random):
    def rarely(
        self, edge_cases: tuple, default: object, probability: float = 0.05
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def time(self, null_chance: float = 0.05) -> datetime | None:
        offset = timedelta(
            days=self.choice((0, 0, 0, 1, 2, 7, 45, 130, 222, 300, 700, 2100)),
            hours=self.choice((0, 0, 1, 2, 12)),
            seconds=self.choice((0, 0, 0, 100, 101, 0.5)),
        )
        return self.rarely((None,), _START_TIME + offset, null_chance)

    def value(self) -> float | None:
        return self.rarely(
            EDGE_CASE_NUMBERS, round(self.gauss(10, 3), self.choice((0, 1))), 0.1
        )


def generate_messy_tables(seed: int, n_activities: int = 500) -> TableBuilder:
    rng = _RandomValueGenerator(seed)
    tables = TableBuilder()
    for i in range(n_activities):
        _add_activity(tables, rng, f"a{i}")
    for activity_id in (None, None, None, "unknown", "unknown"):
        tables.add(
            "memberships",
            activity_id=activity_id,
            group_id=rng.choice(("lost", "01-0")),
        )
        tables.add(
            "results",
            result_id=f"lost{rng.random()}",
            **_generate_editable_fields(rng, activity_id),
        )

    result_ids = [row["result_id"] for row in tables.rows["results"]]
    result_ids += [
        None,
        "new1",
        "new2",
        result_ids[0],
        result_ids[0],
        result_ids[0],
    ] * (len(result_ids) // 40)
    for _ in range(2 * n_activities):
        anomaly_type = rng.rarely(
            (None, "belowloq", "BelowLOQ ", "Other"), rng.choice(_FLAG_TYPES), 0.1
        )
        flagged_id = rng.choice(result_ids)
        tables.add(
            "anomalies",
            result_id=flagged_id,
            anomaly_type=anomaly_type,
            flagged_at=rng.time(),
        )
    for i in range(n_activities // 2):
        _add_feed_rows(
            tables, rng, i, result_ids, f"a{rng.randrange(n_activities + 50)}"
        )
    _add_limits(tables)

    for table_name in _TABLES_WITH_DUPLICATES:
        tables.rows[table_name] += rng.choices(
            tables.rows[table_name], k=n_activities // 10
        )
    for rows in tables.rows.values():
        rng.shuffle(rows)
    return tables


def _generate_editable_fields(
    rng: _RandomValueGenerator, activity_id: str | None, is_qc: bool = False
) -> dict:
    default_grade = rng.choice("AAAAAABBCE") if is_qc else rng.choice((None, ""))
    return {
        "activity_id": activity_id,
        "char_id": rng.choice(_CHAR_IDS),
        "result_value": rng.value(),
        "rslt_qual": rng.choice(EDGE_CASE_STRINGS),
        "storet_qual": rng.choice(EDGE_CASE_STRINGS),
        "unit": rng.choice(EDGE_CASE_STRINGS),
        "qc_orig_dql": rng.choice(("A", "A", "B", "C", "E", "", None)),
        "prec_grade": rng.rarely(
            (None, "", "", "D", "N/A", "B ", "Anom", "a"), default_grade
        ),
        "rslt_status": rng.rarely(_OTHER_STATUSES, "Preliminary", 0.2),
    }


def _add_activity(
    tables: TableBuilder, rng: _RandomValueGenerator, activity_id: str
) -> None:
    sub_id = rng.choice(_SUBMISSIONS)
    is_qc = rng.random() < (0.1 if sub_id in ("02", "03") else 0.35)
    activity_types = (
        ("QFQMR", "QFQMR", "QLQD", "QLQD", "QFBLK")
        if is_qc
        else ("FM", "FMC", "FMDL", "LSR")
    )
    tables.add(
        "activities",
        activity_id=activity_id,
        sub_id=sub_id,
        activity_type=rng.rarely(
            (None, "", "fm"), rng.choice(activity_types), 0.03 if is_qc else 0
        ),
        start_time=rng.time(null_chance=0.02),
        station_id=rng.choice((1, 1, 1, 2, 3, None)),
        loaded_at=rng.time(),
    )
    for _ in range(rng.choice((0, 1, 1, 1, 2, 2, 3, 5))):
        shared_group_ids = (None, "XXXX", "g", "g-x", "lab1", "lab2")
        group_id = rng.rarely(shared_group_ids, f"{sub_id}-{rng.randrange(6)}", 0.25)
        comment = rng.choice(EDGE_CASE_STRINGS)
        tables.add(
            "memberships",
            activity_id=activity_id,
            group_id=group_id,
            member_comment=comment,
        )
    for i in range(rng.randrange(5)):
        tables.add(
            "results",
            result_id=f"{rng.choice(('', 'x'))}{sub_id}-{activity_id}-{i}",
            **_generate_editable_fields(rng, activity_id, is_qc),
            loq=rng.choice((None, math.nan, 0.0, 7.0)),
            agency_dql=rng.choice(("A", "B", "C", None)),
            analytical_start_time=rng.time(),
            org_comment=rng.choice(EDGE_CASE_STRINGS),
        )


def _add_feed_rows(
    tables: TableBuilder,
    rng: _RandomValueGenerator,
    row_id: int,
    result_ids: list,
    activity_id: str,
) -> None:
    tables.add(
        "result_changes",
        change_id=row_id,
        change_op=rng.rarely((None, "u", "X"), rng.choice("IUUUD"), 0.1),
        changed_at=rng.time(),
        result_id=rng.choice(result_ids),
        **_generate_editable_fields(
            rng, rng.rarely((None,), activity_id), is_qc=rng.random() < 0.7
        ),
    )
    tables.add(
        "review_returns",
        return_id=row_id,
        result_id=rng.choice(result_ids),
        reviewer_id=rng.choice((1, 2, None)),
        decided_at=rng.time(),
        reviewed_dql=rng.rarely(_MALFORMED_REVIEW_GRADES, rng.choice("ABCE"), 0.3),
        dql_cmt=rng.choice(EDGE_CASE_STRINGS),
    )
    fields = [
        rng.rarely(("", "activity_id", " ", "a1", "a1"), activity_id, 0.2),
        rng.choice(EDGE_CASE_STRINGS[1:]),
        rng.choice(("FM", "QLQD", "")),
        rng.rarely(_INVALID_DATES, rng.choice(_DATES), 0.2),
        rng.choice(("7", "007", "", "-7", "7 ", "7\n", "tbd", "9" * 18, "1" * 19)),
        "surplus",
    ][: rng.rarely((1, 4, 6), 5, 0.1)]
    line = ",".join(
        rng.choice((text, '"' + text.replace('"', '""') + '"')) for text in fields
    )
    tables.add(
        "activity_uploads",
        line_id=row_id,
        file_name=f"sheet{rng.randrange(9)}.csv",
        received_at=rng.time(null_chance=0),
        raw_line=rng.rarely((None, "", f'"{line}', f'{line}"', f"{line}\n"), line, 0.1),
    )


def _add_limits(tables: TableBuilder) -> None:
    limit_columns = [
        f"{limit_type}_{bound}"
        for limit_type in ("range", "standard", "lenient")
        for bound in ("low", "high")
    ]
    for char_id, precision_kind, limit_a, limit_b, limits in (
        ("ec", "rel", 20.0, 50.0, (0.0, 15.0, 7.0, 12.0, 5.0, 14.0)),
        ("do", "abs", 1.0, 3.0, (None, math.nan, math.nan, 11.0, None, None)),
        (
            "NA",
            None,
            math.nan,
            None,
            (math.nan, None, 9.0, math.nan, math.nan, math.nan),
        ),
    ):
        tables.add(
            "char_limits",
            char_id=char_id,
            precision_kind=precision_kind,
            limit_a=limit_a,
            limit_b=limit_b,
            **dict(zip(limit_columns, limits, strict=True)),
        )
