"""Round trip through an in-memory embedded database (Derby runs inside the Spark JVM)."""

from carteira.sources.jdbc import load_table_jdbc, save_table_jdbc
from carteira.sources.tables import Tables

URL = "jdbc:derby:memory:carteira_test;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_tables_round_trip_with_partitioned_reads(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    for name in ("clientes", "vendas", "produtos"):
        save_table_jdbc(t[name], name, URL, DRIVER, mode="overwrite")
        back = load_table_jdbc(spark, name, URL, DRIVER, partitions=4)
        assert back.schema == t[name].schema
        assert back.rdd.getNumPartitions() == 4
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, t[name].collect()), key=str)


def test_database_copy_is_a_full_refresh(spark, data_root):
    from carteira.sources.jdbc import copy_tables_jdbc

    src = "jdbc:derby:memory:carteira_src;create=true"
    dst = "jdbc:derby:memory:carteira_dst;create=true"
    t = Tables(spark, f"{data_root}/sf0.001")
    for name in ("clientes", "servicos", "financeiro"):
        save_table_jdbc(t[name], name, src, DRIVER, mode="overwrite")
    first = {r.tabela: (r.linhas, r.max_id) for r in copy_tables_jdbc(spark, src, dst, source_properties=DRIVER,
                                                                      target_properties=DRIVER).collect()}
    again = {r.tabela: (r.linhas, r.max_id) for r in copy_tables_jdbc(spark, src, dst, source_properties=DRIVER,
                                                                      target_properties=DRIVER).collect()}
    expected = {n: (t[n].count(), t[n].agg({"id": "max"}).first()[0]) for n in ("clientes", "servicos", "financeiro")}
    assert first == again == expected
