import uuid

import pytest

from conftest import data_dir, duck_for
from shopflow.operators import audience
from shopflow.plans import behaviour
from shopflow.sources.reader import Tables
from shopflow.sources.store import TableStore

EXACT = """
WITH days AS (SELECT DISTINCT CAST(action_at AS DATE) AS last_day FROM user_actions),
ends AS (SELECT last_day, days FROM days, (VALUES (1), (7), (30)) v(days)),
seen AS (SELECT DISTINCT CAST(action_at AS DATE) AS day, user_id, channel FROM user_actions),
who AS (SELECT last_day, days, user_id, max(coalesce(channel = 'mobile', false)) AS m, max(coalesce(channel = 'web', false)) AS w
        FROM ends JOIN seen ON day <= last_day AND day > last_day - days GROUP BY ALL)
SELECT last_day, days, count(user_id), count(user_id) FILTER (m), count(user_id) FILTER (w), count(user_id) FILTER (m AND w)
FROM who GROUP BY ALL"""


def check(found, exact):
    found = {(r[0], r[1]): r[2:] for r in map(tuple, found)}
    assert set(found) == {r[:2] for r in exact}
    for last_day, days, *counts in exact:
        allowed = max(2, 0.05 * counts[0])
        assert all(abs(a - b) <= allowed for a, b in zip(found[last_day, days], counts))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_users_of_ranges_within_five_percent(spark, scale):
    folder = data_dir(scale)
    check(behaviour.active_users_by_range(spark, folder).collect(), duck_for(folder).execute(EXACT).fetchall())


def test_days_are_added_without_older_actions(spark):
    folder, store, name = data_dir("odd"), TableStore(spark), "days_" + uuid.uuid4().hex[:8]
    actions = Tables(spark, folder).user_actions.where("action_at is not null")
    parts = [actions.where("action_at < '2023-06-10'"), actions.where("action_at >= '2023-06-05' and user_id % 2 = 0"),
             actions.where("action_at >= '2023-06-05' and (user_id is null or user_id % 2 = 1)")]
    for part in parts:
        days = audience.add_days(store, name, part)
    con = duck_for(folder)
    check(audience.active_users_by_range(days).collect(), con.execute(EXACT).fetchall())
    exact = con.execute("""SELECT count(DISTINCT user_id), count(DISTINCT user_id) FILTER (channel = 'mobile')
        FROM user_actions WHERE CAST(action_at AS DATE) BETWEEN '2023-05-20' AND '2024-02-03'""").fetchone()
    got = audience.users_between(days, "2023-05-20", "2024-02-03").first()
    assert abs(got.users - exact[0]) <= 0.05 * exact[0] and abs(got.mobile_users - exact[1]) <= 0.05 * exact[0]
    assert tuple(audience.users_between(days, "1999-01-01", "1999-01-02").first()) == (0, 0, 0, 0)
