from conftest import data_dir
from shopflow.plans import retail
from shopflow.plans.oracle import statements

SQL = statements()


def test_table_functions_match_dataframe_jobs(spark):
    folder = data_dir("sf0.01")
    retail.register_sql_functions(spark, folder)
    via_sql = spark.sql("SELECT * FROM best_customer(DATE'2024-12-24')").collect()
    via_df = retail.best_customer_on_day(spark, folder).collect()
    assert via_sql == via_df
    one = spark.sql("SELECT * FROM invoice_quantity(1001)").collect()
    assert one == retail.invoice_quantity(spark, folder, 1001).collect()
    every = spark.sql("SELECT * FROM invoice_quantity()")
    assert every.exceptAll(retail.invoice_quantity(spark, folder)).count() == 0
    assert every.count() == retail.invoice_quantity(spark, folder).count()


def test_scalar_routines_on_boundaries(spark):
    retail.register_sql_functions(spark, data_dir("odd"))
    row = spark.sql(
        "SELECT weekday_of(DATE'2024-12-29') AS sun, weekday_of(DATE'2024-12-28') AS sat, "
        "age_in_years(DATE'1990-12-31', DATE'1991-01-01') AS one, age_in_years(NULL, DATE'2020-01-01') AS none"
    ).first()
    assert (row.sun, row.sat, row.one, row.none) == (1, 7, 1, None)
