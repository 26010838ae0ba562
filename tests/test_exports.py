"""Tests for per-project log exports."""

import gzip
from datetime import date, datetime

from edgemeter import settings
from edgemeter.plans.project_logs import export_project_logs
from tests.support.inputs import make_log_line, make_numbered_rows, write_warehouse
from tests.support.results import assert_rows


def test_export_is_partitioned_by_project_and_overwritten_on_rerun(spark, tmp_path):
    def run_export(dir_name, *registry):
        lines = make_numbered_rows(
            [line_a, line_a, line_b],
            file_name="cdnedge.gz",
            delivered_at=datetime(2024, 4, 1),
        )
        tables = {"log_lines": lines, "registry_lines": make_numbered_rows(registry)}
        data_dir = write_warehouse(tmp_path / dir_name, **tables)
        export_project_logs(spark, data_dir, output_dir=str(tmp_path / "output"))
        part_files = (tmp_path / "output").glob("project-logs/*/*.gz")
        return {
            part.parent.name: gzip.decompress(part.read_bytes()).decode()
            for part in part_files
        }

    line_a = make_log_line(domain="a")
    line_b = make_log_line(domain="b")
    assert run_export(
        "before", "a\t1\tx\tp", "a\t2\ty\tp", "b\t1\tx\tq", "idle\t1\tx\tr"
    ) == {
        "project=p": f"{line_a}\n{line_a}\n",
        "project=q": f"{line_b}\n",
    }
    assert run_export("after", "b\t1\tx\tp") == {"project=p": f"{line_b}\n"}


def test_export_writes_one_file_per_project_and_reads_back_without_shuffle(
    spark, tmp_path
):
    projects = ["", "Odd/%id", *(f"p{n}" for n in range(300))]
    project_lines = [
        (project, make_log_line(domain=f"é{n}")) for n, project in enumerate(projects)
    ]
    lines = [line for _, line in project_lines] * 3
    data_dir = write_warehouse(
        tmp_path / "data",
        log_lines=make_numbered_rows(
            lines, file_name="cdnedge.gz", delivered_at=datetime(2024, 4, 1)
        ),
        registry_lines=make_numbered_rows(
            [f"é{n}\t1\tx\t{project}" for n, project in enumerate(projects)]
        ),
    )
    low_limits_conf = {
        settings.BROADCAST_LIMIT: "5000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with settings.overridden(spark, low_limits_conf):
        exported_logs = export_project_logs(
            spark, data_dir, output_dir=str(tmp_path / "an output")
        )
    assert_rows(exported_logs, *project_lines * 3)
    folder = tmp_path / "an output" / "project-logs"
    assert (folder / "_SUCCESS").exists()
    assert len(list(folder.glob("*/*"))) == len(projects)
    assert (
        "hashpartitioning"
        not in exported_logs._jdf.queryExecution().executedPlan().toString()
    )


def test_export_supports_non_local_hadoop_file_system(spark, tmp_path):
    line = make_log_line(domain="a")
    data_dir = write_warehouse(
        tmp_path / "data",
        log_lines=make_numbered_rows(
            [line], file_name="cdnedge.gz", delivered_at=datetime(2024, 4, 1)
        ),
        registry_lines=make_numbered_rows(["a\t1\tx\tp"]),
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./to", tmp_path.as_uri()
    )
    exported_logs = export_project_logs(
        spark, data_dir, output_dir="viewfs://exports/to/output"
    )
    assert_rows(exported_logs, ("p", line))
    assert len(list(tmp_path.glob("output/project-logs/project=p/*.gz"))) == 1


def test_export_without_traffic_is_empty(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, registry_lines=make_numbered_rows(["idle\t1\tx\tp"])
    )
    assert_rows(export_project_logs(spark, data_dir))
