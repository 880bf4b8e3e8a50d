"""The command-line launcher runs the jobs end to end on the smallest tables."""

from __future__ import annotations

import os

from podium.__main__ import main
from podium.sources.lake import read_layer
from podium.sources.tables import Table, read_table
from podium.sources.topics import Topic, read_messages_batch


def test_lake_publish_stream_and_read(spark, data_dir, scratch, capsys):
    tables = os.path.join(data_dir, "sf0.001")
    main(["lake", "--records", f"{tables}/landed_csv.parquet", "--root", f"{scratch}/lake"])
    assert read_layer(spark, f"{scratch}/lake", "gold", "avg_stats").count() > 0

    main(["publish", "--facts", f"{tables}/athlete_event_results.parquet", "--topic-dir", f"{scratch}/results"])
    published = read_messages_batch(spark, Topic.files("r", f"{scratch}/results")).count()
    assert published == spark.read.parquet(f"{tables}/athlete_event_results.parquet").count()

    name = f"stats_{os.path.basename(scratch).replace('-', '_')}"
    main([
        "stream", "--bio", f"{tables}/athlete_bio.parquet", "--topic-dir", f"{scratch}/results",
        "--stats-topic-dir", f"{scratch}/stats", "--stats-table", name, "--stats-table-path", f"{scratch}/table",
        "--checkpoint", f"{scratch}/checkpoint", "--available-now", "--hot-athlete", "100001",
    ])
    snapshot = read_table(spark, Table.catalog(name))
    assert snapshot.count() > 0

    capsys.readouterr()
    main(["read-stats", "--topic-dir", f"{scratch}/stats", "--checkpoint", f"{scratch}/read"])
    printed = capsys.readouterr().out
    assert printed.count("\n") > snapshot.count()
