"""A small synthetic job board dataset covering every data quality issue allowed in the input tables."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist.sources.tables import SCHEMAS

CRAWLER_USER_ID = "u_1"

# IDs that collide with each other when cast to double, or with small IDs when truncated to 32 bits.
_LARGE_IDS = [2**62 + 3, 2**62 + 4, 2**32 + 7]
USERS = [f"u_{number}" for number in [*range(70), *_LARGE_IDS]]
VACANCIES = [f"v_{number}" for number in [*_LARGE_IDS, *range(340)]]


def write_table(rows: list[dict], table: str, path: Path) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _random_vacancy_id(rng: random.Random) -> str:
    return rng.choice([["v_0"], VACANCIES[:12], VACANCIES][rng.randrange(3)])


def _generate_sessions(rng: random.Random) -> list[dict]:
    """Generate sessions with coarse timestamps, so that action and end times tie. Many sessions cross midnight."""
    regular_users = [
        user for user in USERS[3:] for _ in range(rng.choice([1, 2, 3, 7, 12]))
    ]
    session_users = [CRAWLER_USER_ID] * 200 + ["u_2"] * 101 + regular_users
    sessions = []
    for index, user in enumerate([*session_users, "u_0", "u_0"]):
        start = datetime(2023, 11, rng.randint(1, 20), rng.choice([1, 12, 23, 23]))
        length = 150 if index % 97 == 0 else rng.randint(1, 6)
        sessions.append(
            {
                "session_id": f"s_{index}",
                "user_id": user,
                "vacancy_id": [_random_vacancy_id(rng) for _ in range(length)],
                "action_type": rng.choices([1, 2, 3], [3, 5, 2], k=length),
                "action_dt": [
                    start + timedelta(minutes=30 * rng.randint(0, 3))
                    for _ in range(length)
                ],
            }
        )
    last_day_actions = {
        "vacancy_id": ["v_5"],
        "action_type": [1],
        "action_dt": [datetime(2023, 11, 22, 0, 0, 0, 1)],
    }
    return [*sessions, {"session_id": "s_last", "user_id": "u_777", **last_day_actions}]


def _generate_vacancies(rng: random.Random) -> list[dict]:
    descriptions = [
        None,
        "",
        "<p>Водитель &amp; courier</p>",
        "<B>café</b> 🚀 1 < 2",
        "<ul><li>склад" * 200,
    ]
    names = [
        "Повар",
        "повар",
        "Повар ",
        "caf\xe9",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "12345",
    ]
    vacancies = [
        {
            "vacancy_id": vacancy,
            "name": rng.choice([*names, f"rare {vacancy}"]),
            "company_id": f"c_{rng.choice([0, 0, 2**62, rng.randrange(30)])}",
            "description": rng.choice(descriptions),
            "key_skills": rng.choice([None, [], ["SQL", None, "SQL"], ["сварка"]]),
            "compensation_from": rng.choice([None, 0, 50_000, 2**62 + 1]),
            "compensation_to": rng.choice([None, 0, 40_000]),
            "currency_code": rng.choice([None, "RUR", "rur", "KGS", ""]),
            "area_id": f"a_{rng.randrange(12)}",
            "region_id": rng.choice([None, "ar_0", "ar_10", "ar_9"]),
            "employment": rng.choice([None, "full", "part", "seasonal", ""]),
            "work_schedule": rng.choice([None, "fullDay", "FullDay", "remote"]),
            "work_experience": rng.choice([None, None, "noExperience", "moreThan6"]),
        }
        for vacancy in VACANCIES
        if vacancy not in ("v_3", "v_100", "v_339")
    ]
    repost = vacancies[10] | {"vacancy_id": "v_9000"}
    return [*vacancies, repost]


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        event_time = datetime(2023, 11, rng.choice([19, 22, 22, 23])) + timedelta(
            minutes=30 * rng.randint(-6, 12), microseconds=rng.choice([0, 0, 1])
        )
        event = {
            "event_id": rng.choice([2**62, rng.randrange(400)]),
            "user_id": rng.choice(
                [CRAWLER_USER_ID, rng.choice([*USERS[:12], "u_888"])]
            ),
            "vacancy_id": _random_vacancy_id(rng),
            "action_type": rng.choice([1, 2, 2, 2, 3] * 5 + [0, 4, -1]),
            "action_dt": event_time,
        }
        event |= {column: None for column in list(event)[1:] if rng.random() < 0.03}
        for _ in range(rng.choice([1, 1, 2, 3])):
            delay = timedelta(
                hours=rng.choice([-30, 0, 0, 24, 50]), microseconds=rng.choice([0, 1])
            )
            arrival_time = min(
                max(event_time + delay, datetime(2023, 11, 22)),
                datetime(2023, 11, 24, 23),
            )
            rows.append(event | {"received_at": arrival_time})
    # Timestamps around the daylight saving gap in the tests' time zone, and one far in the future.
    for event_id, time_parts in enumerate(
        [(3, 12, 1, 45), (3, 12, 2, 10), (3, 12, 3, 10), (12, 31, 0, 0)]
    ):
        edge_case = {
            "user_id": "u_5",
            "vacancy_id": "v_0",
            "action_type": 2,
            "action_dt": datetime(2023, *time_parts),
        }
        rows.append(
            edge_case | {"event_id": event_id, "received_at": datetime(2023, 11, 22)}
        )
    return sorted(rows, key=lambda row: row["received_at"])


def _generate_retrieval_lists(rng: random.Random) -> list[dict]:
    rows = []
    for user in [*USERS, "u_999"]:
        for retriever in ("tower", "factor"):
            for phase in ("training", "application"):
                length = rng.choice([None, 0, 5, 40, 300])
                if length is not None:
                    distances = sorted(rng.randrange(9) / 4 for _ in range(length))
                    candidates = {
                        "vacancy_id": rng.sample(VACANCIES, length),
                        "distance": distances,
                    }
                    rows.append(
                        {
                            "user_id": user,
                            "retriever": retriever,
                            "phase": phase,
                            **candidates,
                        }
                    )
    return rows


def _generate_predictions(rng: random.Random) -> list[dict]:
    def sample_predictions() -> list[str] | None:
        length = rng.choice([None, 0, 3, 100, 100])
        return (
            None if length is None else [_random_vacancy_id(rng) for _ in range(length)]
        )

    rows = [
        {"user_id": user, "model_version": version, "predictions": sample_predictions()}
        for version in (3, 4, 7)
        for user in USERS[:40]
        if rng.random() < 0.8
    ]
    return [*rows, {"user_id": "u_999", "model_version": 9, "predictions": None}]


def _generate_factors(rng: random.Random, key_col: str, ids: list[str]) -> list[dict]:
    """Generate factor vectors. About a third are multiples of one base vector, including some zero vectors."""
    base_vector = [rng.randint(-8, 8) / 8 for _ in range(64)]

    def sample_vector() -> list[float]:
        scale = rng.choice([0, 1, 1, 1, 3] + [None] * 10)
        return [
            rng.randint(-8, 8) / 8 if scale is None else scale * value
            for value in base_vector
        ]

    return [
        {key_col: entity_id, "factors": sample_vector()}
        for entity_id in ids
        if rng.random() < 0.95
    ]


def _generate_metrics(rng: random.Random) -> list[dict]:
    def sample_metric() -> float | None:
        return rng.choice(
            [None, None, float("nan"), rng.random() * 10 ** rng.randint(-9, 2)]
        )

    return [
        {
            "run_id": rng.choice([0, 1, 2**62]),
            "epoch": rng.choice([None, 1]),
            "step": rng.choice([0, 99, 100, 2**62 + 1, rng.randrange(5000)]),
            "train_loss": sample_metric(),
            "val_loss_epoch": sample_metric(),
            "val_accuracy": sample_metric(),
        }
        for _ in range(300)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sessions = _generate_sessions(rng)
    test = [*sessions[::11], sessions[-1]]
    train = [session for session in sessions if session not in test[3:]]
    return {
        "train_sessions": rng.sample(
            train + train[::9] + train[:1] * 40, len(train) + len(train[::9]) + 40
        ),
        "test_sessions": test + test[:5],
        "vacancies": _generate_vacancies(rng),
        "action_feed": _generate_feed(rng),
        "retrieved_lists": _generate_retrieval_lists(rng),
        "past_predictions": _generate_predictions(rng),
        "user_factors": _generate_factors(rng, "user_id", USERS),
        "vacancy_factors": _generate_factors(rng, "vacancy_id", VACANCIES),
        "training_metrics": _generate_metrics(rng),
    }


def write_tables(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write all input tables to `output_dir` and return its path. Tables missing from `tables` are written empty."""
    for table in SCHEMAS:
        write_table(tables.get(table, []), table, output_dir / f"{table}.parquet")
    return str(output_dir)
