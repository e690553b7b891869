from ridelake.__main__ import main


def test_runs_a_query(spark, tables_small, capsys):
    assert main(["rides_by_type", tables_small, "--rows", "2"]) == 0
    out = capsys.readouterr().out
    assert "fhvhv" in out and "only showing top 2 rows" in out
