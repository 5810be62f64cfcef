import os

from streamlens.sources.landing import landed_text_lines


def test_each_landed_file_is_read_once(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write(b"x y\n\n  \nlast")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        q = (landed_text_lines(spark, folder).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination(300)

    run()
    with open(os.path.join(folder, "b.txt"), "wb") as fh:
        fh.write("é\r\nz\n".encode("utf-8"))
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted([("a.txt", "x y"), ("a.txt", ""), ("a.txt", "  "), ("a.txt", "last"),
                          ("b.txt", "é"), ("b.txt", "z")])
