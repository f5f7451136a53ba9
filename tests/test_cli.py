import pytest

from cohortloom.cli import main


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(("var_type", "status"), [("integer", 0), ("number", 1)])
def test_dictionary_lint_sets_exit_status(tmp_path, var_type, status):
    source = tmp_path / "dictionary"
    data_dir = str(tmp_path / "data")
    (source / "variables").mkdir(parents=True)
    (source / "variables" / "age.json").write_text(
        f'{{"id": "age", "type": "{var_type}"}}'
    )
    assert main(["stage_dictionary", str(source), data_dir, "demo", "0.1.0"]) == 0
    assert main(["dictionary_lint", data_dir, "--expect-empty"]) == status
