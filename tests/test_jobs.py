"""End-to-end job tests covering outputs, input validation and resuming interrupted runs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortscope.cli import main
from cohortscope.errors import FitError, InputError
from cohortscope.operators.kmodes import KModesModel
from cohortscope.plans.cases import clean_cases
from cohortscope.plans.categorical import (
    segment_categorical_files,
    segment_categorical_records,
)
from cohortscope.plans.feature_spec import FeatureSpec
from cohortscope.plans.mixed import MixedSegmenter, labelled_cases
from cohortscope.plans.numeric import (
    NumericSegmentation,
    NumericSettings,
    export_predictions,
    segment_numeric_files,
)
from cohortscope.plans.stages import StageRunner
from cohortscope.queries.inputs import restore_extracts
from cohortscope.registry import CASE_ID, CATEGORIES, CONDITIONS, FEATURE_COLUMNS
from cohortscope.sources.tables import Tables
from tests.support import assert_rows, column, read_report, write_files


@pytest.fixture(scope="module")
def tables(spark, odd_registry):
    return Tables(spark, odd_registry.folder)


@pytest.fixture(scope="module")
def extracts(tables):
    return restore_extracts(tables)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_both_numeric_modes_write_to_same_output_folder(spark, extracts, tmp_path):
    result = segment_numeric_files(spark, extracts, str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path)
    main(["numeric-files", extracts, str(tmp_path), "--mode", "A2", "--k", "3"])
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert len(read_report(tmp_path / "profile_A2")) == 3

    sizes = [int(row["n"]) for row in read_report(tmp_path / "profile_A1")]
    assert sizes == sorted(sizes, reverse=True)
    assert sum(sizes) == len(set(column(result.predictions, "rid")))
    curve = read_report(tmp_path / "silhouette_curve_A1")
    assert {
        int(row["k"]): float(row["silhouette"]) for row in curve
    } == result.silhouettes
    diagnostics = read_report(tmp_path / "diagnostics_A1")
    assert {row["feature"] for row in diagnostics} == set(FEATURE_COLUMNS)
    assert len(read_report(tmp_path / "correlations_A1")) == 16
    assert len(read_report(tmp_path / "centres_A1")) == result.k
    scatter_df = spark.read.csv(str(tmp_path / "scatter_sample_A1"), header=True)
    assert 0.1 < scatter_df.count() / sum(sizes) < 0.3
    files_df = spark.read.csv(str(tmp_path / "files_A1"), header=True)
    assert set(column(files_df, "status")) == {"loaded", "rejected"}

    main(
        ["score-files", extracts, str(tmp_path), "--model", str(tmp_path / "model_A1")]
    )
    scored_df = spark.read.parquet(str(tmp_path / "scored"))
    assert (
        clean_cases(spark.read.parquet(str(tmp_path / "raw_A1"))).count()
        == scored_df.count()
    )
    common_cols = [CASE_ID, "file_id", "cluster"]
    assert_rows(
        scored_df.select(common_cols), result.predictions.select(common_cols).collect()
    )


def test_files_without_flags_use_their_two_features_as_components(spark, tmp_path):
    lines = [f"{20 + n % 9};1/1/2021;1/{1 + n % 4}/2021" for n in range(36)]
    text = "\n".join(["EDAD;FECHA_SINTOMAS;FECHA_INGRESO", *lines])
    folder = write_files(tmp_path / "in", {"a.csv": text})
    result = segment_numeric_files(spark, folder, str(tmp_path / "out"))
    rows = result.model.standardizer.transform(result.predictions).collect()
    assert all((row.pc1, row.pc2) == (row.z_edad, row.z_ingreso) for row in rows)


@pytest.mark.parametrize(
    ("text", "mode", "error", "message"),
    [
        ("FOLIO\n1", "A1", InputError, "no input file"),
        ("EDAD\n1\n2\n3", "A1", FitError, "need 2 features"),
        ("EDAD,UCI\n5,1\n5,1", "A1", FitError, "has a silhouette"),
        ("EDAD,UCI\n5,1\n6,2", "A2", FitError, "has no cases"),
        ("EDAD,UCI\n5,1\n6,2", "B", InputError, "mode must be"),
    ],
)
def test_numeric_job_rejects_invalid_input(spark, tmp_path, text, mode, error, message):
    folder = write_files(tmp_path / "in", {"a.csv": text})
    with pytest.raises(error, match=message):
        segment_numeric_files(spark, folder, str(tmp_path / "out"), mode)


def test_resume_skips_completed_stages_and_reruns_corrupted_stage(tables, tmp_path):
    def create_job(k=None):
        settings = NumericSettings(k=k, ks=[2, 3])
        return NumericSegmentation(
            tables.records(), CASE_ID, str(tmp_path), settings, resume=True
        )

    selected_k = create_job().choose_k()
    assert not (tmp_path / "predictions_A1").exists()
    initial_mtimes = get_file_mtimes(tmp_path)
    result = create_job().run()
    predictions = result.predictions.collect()
    assert result.k == selected_k

    next((tmp_path / "predictions_A1").glob("*.parquet")).write_text(
        "made up: a torn write"
    )
    assert_rows(create_job().run().predictions, predictions)
    assert len(set(column(create_job(k=5).run().predictions, "cluster"))) == 5
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_resume_detects_replaced_file_and_changed_filter(spark, tmp_path):
    def run_with_resume(first_id: int, condition: str) -> list[int]:
        ids = range(first_id, first_id + 9)
        table = pa.table({CASE_ID: ids, "edad": [str(n % 3 * 20) for n in ids]})
        pq.write_table(table, tmp_path / "records.parquet")
        df = spark.read.parquet(str(tmp_path / "records.parquet")).where(condition)
        settings = NumericSettings(ks=[2])
        job = NumericSegmentation(
            df, CASE_ID, str(tmp_path / "out"), settings, resume=True
        )
        return sorted(column(job.run().predictions, CASE_ID))

    assert run_with_resume(10, "true") == list(range(10, 19))
    assert run_with_resume(20, "true") == list(range(20, 29))
    assert run_with_resume(20, f"{CASE_ID} < 25") == list(range(20, 25))


def test_stale_stages_are_not_reused(spark, tmp_path):
    def run_stages(names, fingerprint="same", resume=True):
        runner = StageRunner(spark, str(tmp_path), fingerprint, resume)
        written = []

        def write_stage(path):
            written.append(path[-1])
            write_files(tmp_path / path, {"part": "data"})

        for name in names:
            runner.run(name, write_stage)
        return "".join(written)

    assert [run_stages("ab"), run_stages("abc"), run_stages("abc")] == ["ab", "c", ""]
    assert [run_stages("a", resume=False), run_stages("abc")] == ["a", "bc"]
    (tmp_path / "_receipts" / "b.json").write_text("{")
    assert [run_stages("abc"), run_stages("abc", fingerprint="changed")] == [
        "bc",
        "abc",
    ]


def test_export_predictions_requires_key_column(spark, tmp_path):
    with pytest.raises(InputError, match=CASE_ID):
        export_predictions(spark.range(1).toDF("cluster"), CASE_ID, str(tmp_path))


def test_kmodes_fitted_on_sample_assigns_all_cases(spark, extracts, tmp_path):
    result = segment_categorical_files(
        spark, extracts, str(tmp_path), k=3, sample_size=80
    )
    assignments_df = spark.read.csv(str(tmp_path / "assignments"), header=True)
    assert 50 < sum(result.sweep.sizes[2]) < 110 < assignments_df.count()
    assert (
        sum(int(row["n"]) for row in read_report(tmp_path / "modes"))
        == assignments_df.count()
    )
    assert KModesModel.load(spark, str(tmp_path / "model")) == result.model
    costs = [int(row["cost"]) for row in read_report(tmp_path / "costs")]
    (summary,) = read_report(tmp_path / "summary")
    assert (len(costs), summary["k"], int(summary["lowest_cost"])) == (
        11,
        "3",
        min(costs),
    )
    assert (
        max(int(row["level_rank"]) for row in read_report(tmp_path / "top_levels"))
        == 10
    )
    for variable in CATEGORIES:
        shares = read_report(tmp_path / "level_shares" / f"variable={variable}")
        reported_counts = [
            (row["cluster"], row["level"] or None, int(row["n"])) for row in shares
        ]
        counts_df = assignments_df.groupBy("cluster", variable).count()
        assert_rows(counts_df, [cell for cell in reported_counts if cell[2]])


def test_reports_distinguish_null_from_empty_string(tables, tmp_path):
    cli_args = ["--variables", "asma, tipo_paciente", "--ks", "2-3"]
    main(["categorical-registry", tables.folder, str(tmp_path), *cli_args])
    (path,) = tmp_path.glob("level_shares/variable=tipo_paciente/*.csv")
    levels = {line.split(",")[1] for line in path.read_text().splitlines()[1:]}
    assert levels == {"", '""', " ", "1"}
    assert [row["k"] for row in read_report(tmp_path / "costs")] == ["2", "3"]


def test_numeric_job_supports_custom_features(spark, tmp_path):
    lines = [f"{60 + n % 2 * 40 + n % 3} kg|{1 + n % 2}|{1 + n % 2}" for n in range(60)]
    folder = write_files(
        tmp_path / "in", {"a.csv": "\n".join(["PESO|ASMA|TOS", *lines])}
    )
    args = ["--features", "peso,lungs,edad", "--score", "lungs=asma,tos"]
    out = tmp_path / "out"
    main(["numeric-files", folder, str(out), *args, "--ks", "2-3", "--k-fraction", "1"])
    profile = [list(row.items())[1:] for row in read_report(out / "profile_A1")]
    assert sorted(profile) == [
        [("n", "30"), ("peso_mean", weight), ("lungs_mean", score), ("edad_mean", "")]
        for weight, score in [("101.0", "0.0"), ("61.0", "2.0")]
    ]
    assert [row["k"] for row in read_report(out / "silhouette_curve_A1")] == ["2", "3"]
    assignments_df = spark.read.csv(str(out / "assignments_A1"), header=True)
    assert sorted(
        column(assignments_df.groupBy("cluster", "lungs").count(), "count")
    ) == [30, 30]

    score_command = ["score-files", folder, str(out), "--model", str(out / "model_A1")]
    main([*score_command, *args])
    assert spark.read.parquet(str(out / "scored")).count() == 60
    with pytest.raises(SystemExit, match="other features"):
        main(score_command)


def test_saved_mixed_model_reproduces_written_assignments(spark, tables, tmp_path):
    spec = FeatureSpec(["edad", "score_gravedad"])
    variables = ["uci", "tipo_paciente"]
    cli_args = [
        "--features",
        ",".join(spec.columns),
        "--variables",
        ",".join(variables),
    ]
    main(["mixed-registry", tables.folder, str(tmp_path), *cli_args, "--ks", "3"])
    cases_df = labelled_cases(tables.records(), tables.catalog(), spec, variables)
    predictions_df = MixedSegmenter.load(spark, str(tmp_path / "model")).transform(
        cases_df
    )
    written_rows = spark.read.parquet(str(tmp_path / "assignments")).collect()
    assert_rows(predictions_df.select(CASE_ID, "cluster"), written_rows)
    for report in ("prototypes", "profile", "level_shares/variable=tipo_paciente"):
        assert sum(int(row["n"]) for row in read_report(tmp_path / report)) == len(
            written_rows
        )


def test_associations_skip_files_with_missing_variables(spark, tables, tmp_path):
    files = {"a.csv": "SEXO;ASMA\n1;1\nF;2\n2;2\n", "b.csv": "SEXO\n1\n"}
    command = [
        "associations",
        write_files(tmp_path / "in", files),
        str(tmp_path / "out"),
    ]
    main([*command, "--registry", tables.folder, "--variables", "sexo,asma"])
    prevalence = read_report(tmp_path / "out" / "prevalence_by_sex")
    assert [(row["sexo"], row["prevalence"]) for row in prevalence] == [
        ("F", "0.5"),
        ("M", "0.0"),
    ]
    assert [
        row["missing"] for row in read_report(tmp_path / "out" / "files_left_out")
    ] == ["ASMA"]
    with pytest.raises(SystemExit, match="no file has all"):
        main([*command, "--registry", tables.folder])


def test_rescoring_overwrites_scored_and_quarantined_records(spark, tables, tmp_path):
    folder = write_files(
        tmp_path / "in", {"a.csv": "EDAD\n40\n999\n40\n", "b.csv": "FOLIO\n1\n"}
    )
    main(["refine-presets", tables.folder, str(tmp_path / "models")])
    for _ in range(2):
        main(
            [
                "score-extracts",
                folder,
                f"{tmp_path}/out",
                "--model",
                str(tmp_path / "models"),
            ]
        )
    assert column(spark.read.parquet(f"{tmp_path}/out/scored"), "edad") == [40, 40]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows(
        quarantine_df.select("edad", "bad_age", "bad_date_order"),
        [("999", True, False)],
    )


def test_registry_job_reports_associations(spark, tables, tmp_path):
    main(["categorical-registry", tables.folder, str(tmp_path)])
    assert len(read_report(tmp_path / "cramers_v")) == 6
    assert {row["flag"] for row in read_report(tmp_path / "prevalence_by_sex")} == set(
        CONDITIONS
    )
    assignments_df = spark.read.csv(str(tmp_path / "assignments"), header=True)
    assert assignments_df.count() == tables.records().count()


def test_categorical_job_rejects_invalid_input(spark, tables, tmp_path):
    files = {
        "a.csv": "SEXO;DIABETES;HIPERTENSION;OBESIDAD\n",
        "b.csv": "SEXO,DIABETES\n",
    }
    with pytest.raises(SystemExit, match="no comma-separated file"):
        main(
            [
                "categorical-files",
                write_files(tmp_path / "in", files),
                str(tmp_path / "out"),
            ]
        )
    with pytest.raises(SystemExit, match="no table"):
        main(["categorical-registry", str(tmp_path / "absent"), str(tmp_path / "out")])
    with pytest.raises(InputError, match="obesidad"):
        segment_categorical_records(
            tables.records().drop("obesidad"), {}, str(tmp_path / "out")
        )


@pytest.mark.parametrize(
    ("command", "result", "summary_column"),
    [
        ("ingest", "raw", "n_with_edad"),
        ("ingest-new", "raw", "n_rows"),
        ("merge", "merged", "n_updated"),
        ("numeric-registry", "predictions_A1", "edad_mean"),
    ],
)
def test_commands_write_table_and_print_summary(
    tables, extracts, tmp_path, capsys, command, result, summary_column
):
    main(
        [
            command,
            extracts if command.startswith("ingest") else tables.folder,
            str(tmp_path),
        ]
    )
    assert summary_column in capsys.readouterr().out
    assert tables.spark.read.parquet(str(tmp_path / result)).count() > 300
