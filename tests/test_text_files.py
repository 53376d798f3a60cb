from adpulse.sources import app_dict, raw_log
from adpulse.sources.text_files import read_app_dict_text, read_numbered_lines, read_raw_log_text, read_stop_words_text
from helpers import raw_line


def _write(path, lines):
    with open(path, "w", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(lines) + "\n")


def test_numbered_lines_follow_files_and_positions(spark, scratch):
    folder = f"{scratch}/dict"
    import os

    os.makedirs(folder)
    first = [f"a{i}:n{i}" for i in range(3000)] + ["", "nocolon", " a1 :pad"]
    second = ["a1:late", "a5:"]
    _write(f"{folder}/part-a.txt", first)
    _write(f"{folder}/part-b.txt", second)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = read_numbered_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        numbered = lines.orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r.line for r in numbered] == first + second
    assert [r.line_no for r in numbered] == list(range(1, len(first) + len(second) + 1))
    dictionary = dict(tuple(r) for r in app_dict.app_dictionary(read_app_dict_text(spark, folder)).collect())
    assert dictionary["a1"] == "late" and dictionary["a5"] == "" and dictionary[" a1 "] == "pad"
    assert "nocolon" not in dictionary and len(dictionary) == 3001


def test_raw_log_and_stop_words_from_text(spark, scratch):
    log = f"{scratch}/log.txt"
    _write(log, [raw_line({"sessionid": "s1", "requestmode": 1}), "short,line", ""])
    lines = read_raw_log_text(spark, log)
    assert [r.sessionid for r in raw_log.typed_events(lines).collect()] == ["s1"]
    assert sorted(r.n_fields for r in raw_log.rejected_lines(lines).collect()) == [1, 2]
    words = f"{scratch}/stop.txt"
    _write(words, ["the", "The", "the ", "", "the"])
    assert sorted(r.word for r in read_stop_words_text(spark, words).distinct().collect()) == ["", "The", "the", "the "]
