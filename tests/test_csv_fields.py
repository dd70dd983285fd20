"""The CSV field splitter against a plain statement of its rule, on random lines."""

import random

from pyspark.sql import functions as F

from quarrykit.functions.parsing import csv_fields, csv_unquote


def reference_fields(line: str) -> list[str]:
    """Commas separate fields; a field starting with a quote runs to its closing
    quote (two quotes inside stand for one) and must end the field; any other
    field, or a quoted one that is not closed properly, is taken as written."""
    fields, i, n = [], 0, len(line)
    while True:
        end = line.find(",", i)
        end = n if end < 0 else end
        value = line[i:end]
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ","):
                value, end = "".join(buf), j
        fields.append(value)
        if end >= n:
            return fields
        i = end + 1
        if i == n:
            fields.append("")
            return fields


def test_splitter_matches_rule_on_random_lines(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', ' ', '""', ',"', '",']
    lines = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12)))
                    for _ in range(2000)})
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select("line", F.transform(csv_fields(F.col("line")), csv_unquote).alias("f")).collect()
    for row in got:
        assert row["f"] == reference_fields(row["line"]), row["line"]


def test_known_lines():
    assert reference_fields('"a3","Desk","oak, wide","Acme","90"') == ["a3", "Desk", "oak, wide", "Acme", "90"]
    assert reference_fields('a,,b,') == ["a", "", "b", ""]
    assert reference_fields('"x""y",z') == ['x"y', "z"]
    assert reference_fields('"abc"def,x') == ['"abc"def', "x"]
