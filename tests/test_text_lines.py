"""Plain text files read as numbered lines."""

from quarrykit.sources.landing import read_text_lines


def test_numbers_are_unique_and_do_not_depend_on_splits(spark, tmp_path):
    # One odd feed: blank lines, equal lines, all three line ends and a last line without one.
    first = [f"line {i % 50}" * (i % 7) for i in range(4000)]
    (tmp_path / "a.csv").write_text("\n".join(first))
    (tmp_path / "b.csv").write_bytes(b"x\r\n\r\n x,\"y\" \rlast\n")
    (tmp_path / "c.csv").write_text("")
    paths = [str(tmp_path / f"{n}.csv") for n in "abc"]

    def read():
        return sorted((r["source"], r["line_no"], r["line"], r["line_id"])
                      for r in read_text_lines(spark, *paths).collect())

    whole = read()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3001")
        assert spark.read.text(paths[0]).rdd.getNumPartitions() > 5
        assert read() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r[2] for r in whole if r[0] == "feed_1"] == first
    assert [r[1:3] for r in whole if r[0] == "feed_2"] == [(1, "x"), (2, ""), (3, ' x,"y" '), (4, "last")]
    assert sorted(r[3] for r in whole) == list(range(1, 4005))
