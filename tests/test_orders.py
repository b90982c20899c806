"""Orders: shipping times, retention, product pairs, star schema."""

from __future__ import annotations

import pytest

from casebook.plans import orders, store
from tests.oracle import assert_same

CASES = [
    (orders.store_order_ship_days, orders.STORE_ORDER_SHIP_DAYS_SQL),
    (orders.store_customer_retention, orders.STORE_CUSTOMER_RETENTION_SQL),
    (orders.store_bought_together, orders.STORE_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_star_gives_back_every_line(spark, data_root, tmp_path):
    lines = store.clean_lines(spark, f"{data_root}/odd")
    star = orders.build_star(lines, str(tmp_path))
    joined = star["facts"]
    for name, columns in orders.DIMENSIONS.items():
        assert star[name].select(*columns).distinct().count() == star[name].count()
        joined = joined.join(star[name], f"{name}_key")
    columns = [c for c in lines.columns if c != "order_month"]
    assert joined.count() == lines.count()
    assert joined.select(*columns).exceptAll(lines.select(*columns)).count() == 0


def test_star_without_a_dimension_row_is_refused(spark, small_dir, tmp_path):
    lines = store.clean_lines(spark, small_dir)
    star = orders.build_star(lines, str(tmp_path))
    with pytest.raises(ValueError, match="customer"):
        orders.check_star(star | {"customer": star["customer"].limit(0)}, lines.count())
