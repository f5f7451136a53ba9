"""Compare the dictionary jobs with file-by-file reference implementations in plain Python."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import pytest

from cohortloom.jobs import discover_jobs
from cohortloom.operators.codebook import collect_declarations, decode_choices
from cohortloom.plans.dictionary.catalog import dictionary_export
from cohortloom.plans.dictionary.lint import CHECKS, dictionary_lint
from cohortloom.plans.intake.staging import stage_dictionary
from cohortloom.sources.dictionaries import load_domains, load_forms, load_variables
from tests.cohort import read_rows
from tests.support import assert_rows_equal, bfs_distances

BROKEN = object()
DEFINITION = ("display_name", "description", "type", "domain", "units", "calculation")
YES_NO = '[{"value": "1", "display_name": "Yes"}, {"value": "0", "display_name": "No"}]'

# All of these files, including the malformed ones, are synthetic test data.
EDGE_CASE_DICTIONARY = {
    "variables/Body (size)/é & co/age.json": json.dumps(
        {
            "id": "age",
            "display_name": ' Age, "exact"\r\nin \\ years ',
            "description": "See :BMI:, :age:, :gone: and :Gone: at 10:30:00; :a:b: :cut:",
            "type": "integer",
            "units": "",
            "calculation": "if BMI > 1e3 then sum (bmi, Ghost_1) else 'N'",
            "labels": ["a;b", 7],
            "forms": ["Intake", "intake", 3, None, "nowhere", ""],
            "commonly_used": False,
            "unknown": {"id": "inner"},
        }
    ),
    "variables/bmi.json": '{"id": "x", "id": "bmi", "description": "\\u003aage:", "type": "text"}',
    "variables/Old/BMI.json": '{"id": 5, "type": "choices", "domain": "", "description": ":sex:"}',
    "variables/Other/bmi.json": '{"type": "choices", "domain": "YesNo", "commonly_used": "true"}',
    "variables/sex.json": json.dumps(
        {"display_name": "😴" * 255, "domain": "no", "labels": "a"}
    ),
    "variables/long.json": json.dumps(
        {"display_name": "x" * 256, "type": "numeric", "forms": {}}
    ),
    "variables/cut.json": '{"id": "cut", "description": ":age:',
    "variables/trailing.json": '{"id": "trailing", "type": "text"} {}',
    "variables/list.json": '[{"id": "list", "type": "text", "domain": "lonely"}]',
    "variables/2nd.x.json": "null",
    "variables/empty.json": "",
    "domains/yesno.json": YES_NO,
    "domains/Old/YESNO.json": json.dumps(
        [
            {"value": code, "display_name": name}
            for code, name in zip("010", [" NO", "yes", "no"])
        ]
    ),
    "domains/lonely.json": '[{"value": 1, "display_name": "", "description": "d"}, "x", null]',
    "domains/twice.json": '[{"value": 1, "value": "1", "display_name": "One"}]',
    "domains/none.json": "[]",
    "domains/object.json": '{"value": "1", "display_name": "Yes"}',
    "domains/comma.json": "[{},]",
    "forms/intake.json": '{"id": "intake", "display_name": "Intake", "code_book": ""}',
    "forms/Old/INTAKE.json": '{"id": "intake", "code_book": 3}',
    "forms/spare.json": "{'id': 'spare'}",
}
EDGE_CASE_VERSIONS = {
    ("alpha", "0.9.0"): EDGE_CASE_DICTIONARY,
    ("alpha", "0.10.0"): {
        "variables/Moved/bmi.json": '{"type": "text", "units": 1, "description": ":age:"}',
        "variables/long.json": '{"type": "numeric"}',
        "variables/cut.json": "{}",
    },
    ("alpha", "0.010.0"): {"domains/yesno.json": YES_NO},
    ("alpha", "0.10.1"): {
        "variables/bmi.json": '{"description": ":age:", "type": "text"}'
    },
    ("alpha", "100000000000000000000.0.0"): {
        "variables/bmi.json": '{"description": ""}'
    },
    ("alpha", "draft"): {"variables/draft.json": "{}"},
    ("beta", "1.0.0"): {"domains/answer.json": YES_NO},
}


@dataclass
class DictionaryFile:
    file_id: int
    study: str
    dict_version: str
    file_path: str
    body: str

    def __post_init__(self):
        self.kind, *folders, name = self.file_path.split("/")
        self.folder, self.stem = "/".join(folders), name.removesuffix(".json")
        self.home = (self.study, self.dict_version)
        self.origin = (self.file_id, *self.home)

    @cached_property
    def content(self):
        try:
            return json.loads(self.body)
        except ValueError:
            return BROKEN

    def get(self, name, expected_type=str):
        return get_typed_field(self.content, name, expected_type)

    def strings(self, name):
        return [item for item in self.get(name, list) or () if isinstance(item, str)]

    def links(self):
        matches = re.findall(
            r":([A-Za-z]\w*):", self.get("description") or "", re.ASCII
        )
        return [name.lower() for name in matches]


def get_typed_field(content, name, expected_type=str):
    value = content.get(name) if isinstance(content, dict) else None
    return value if isinstance(value, expected_type) else None


def filter_valid_files(files, kind):
    root_type = list if kind == "domains" else dict
    return [
        file
        for file in files
        if file.kind == kind and isinstance(file.content, root_type)
    ]


def names(files):
    return Counter((file.home, file.kind, file.stem.lower()) for file in files)


def is_code_list(content):
    return isinstance(content, list) and all(
        get_typed_field(option, name) is not None
        for option in content
        for name in ("value", "display_name")
    )


def exported(files) -> Iterator[tuple]:
    for file in filter_valid_files(files, "variables"):
        joined_lists = (";".join(file.strings(name)) for name in ("labels", "forms"))
        values = (
            file.folder,
            file.stem,
            *map(file.get, ("id", *DEFINITION)),
            *joined_lists,
        )
        yield *file.origin, *(value or None for value in values), file.get(
            "commonly_used", bool
        )


def options(files) -> Iterator[tuple]:
    for file in filter_valid_files(files, "domains"):
        for position, option in enumerate(file.content, start=1):
            values = (
                get_typed_field(option, name)
                for name in ("value", "display_name", "description")
            )
            yield *file.origin, file.stem, position, *values


def forms(files) -> Iterator[tuple]:
    usage_counts = Counter(
        (file.home, name)
        for file in filter_valid_files(files, "variables")
        for name in {form.lower() for form in file.strings("forms")}
    )
    for file in filter_valid_files(files, "forms"):
        values = map(file.get, ("id", "display_name", "code_book"))
        yield *file.origin, file.stem, *values, usage_counts[
            file.home, file.stem.lower()
        ]


def findings(files) -> Iterator[tuple]:
    name_counts = names(files)
    valid_types = ("identifier", "choices", "integer", "numeric", "text", "time")
    for file in files:
        failed = {
            "name_format": not re.fullmatch("[a-z][a-z0-9_]*", file.stem),
            "name_unique": name_counts[file.home, file.kind, file.stem.lower()] > 1,
            "json": file.content is BROKEN,
        }
        if file.content is not BROKEN and file.kind == "domains":
            failed["domain_format"] = not is_code_list(file.content)
        elif file.content is not BROKEN:
            failed["name_match"] = file.get("id") != file.stem
        if file.content is not BROKEN and file.kind == "variables":
            domain, form_names = file.get("domain"), file.strings("forms")
            failed["type"] = file.get("type") not in valid_types
            failed["domain_specified"] = file.get("type") == "choices" and not domain
            failed["domain_exists"] = (
                domain and not name_counts[file.home, "domains", domain.lower()]
            )
            failed["form_exists"] = not all(
                name_counts[file.home, "forms", f.lower()] for f in form_names
            )
        yield from (
            (*file.origin, file.file_path, check) for check in failed if failed[check]
        )


def optional_findings(files) -> Iterator[tuple]:
    for file in filter_valid_files(files, "variables"):
        is_numeric = file.get("type") in ("numeric", "integer")
        failed = {
            "name_length": len(file.get("display_name") or "") > 255,
            "units": is_numeric and file.get("units") not in ("minutes", "hours"),
            "two_labels": is_numeric and len(file.get("labels", list) or ()) < 2,
        }
        yield from (
            (*file.origin, file.file_path, check) for check in failed if failed[check]
        )


def dangling(files) -> Iterator[tuple]:
    name_counts = names(files)
    for file in filter_valid_files(files, "variables"):
        for target, mentions in Counter(file.links()).items():
            if not name_counts[file.home, "variables", target]:
                yield *file.origin, target, mentions


def formula_inputs(files) -> Iterator[tuple]:
    name_counts = names(files)
    for file in filter_valid_files(files, "variables"):
        stripped = re.sub(
            r"'\w*'|\w+ *\(", " ", (file.get("calculation") or "").lower()
        )
        for token in set(re.findall(r"\w+", stripped)) - {
            "if",
            "then",
            "else",
            "and",
            "or",
            "not",
        }:
            if token[0].isalpha():
                yield *file.origin, file.stem, token, name_counts[
                    file.home, "variables", token
                ] > 0


def unused(files) -> Iterator[tuple]:
    used = set()
    for file in filter_valid_files(files, "variables"):
        used |= {(file.home, "forms", name.lower()) for name in file.strings("forms")}
        if file.get("domain") is not None:
            used.add((file.home, "domains", file.get("domain").lower()))
    for file in files:
        if (
            file.kind != "variables"
            and (file.home, file.kind, file.stem.lower()) not in used
        ):
            yield *file.origin, file.kind, file.stem


def equivalents(files) -> Iterator[tuple]:
    groups = defaultdict(list)
    for file in filter_valid_files(files, "domains"):
        if file.content and is_code_list(file.content):
            pairs = (
                (o["value"], o["display_name"].strip(" ").lower()) for o in file.content
            )
            groups[frozenset(pairs)].append(file)
    for code_set, group in groups.items():
        ids, studies = [file.file_id for file in group], {file.study for file in group}
        if len(ids) > 1:
            yield from (
                (file_id, min(ids), len(ids), len(studies), len(code_set))
                for file_id in ids
            )


def numbers(version):
    return [int(part) for part in version.split(".")]


def steps(files) -> Iterator[tuple]:
    version_keys = {
        file.home for file in files if re.fullmatch(r"\d+\.\d+\.\d+", file.dict_version)
    }
    for old, new in pairwise(
        sorted(version_keys, key=lambda key: (key[0], numbers(key[1]), key[1]))
    ):
        if old[0] == new[0]:
            yield *old, new[1]


def changes(files) -> Iterator[tuple]:
    variables = defaultdict(dict)
    for file in sorted(
        filter_valid_files(files, "variables"), key=lambda file: file.file_id
    ):
        variables[file.home].setdefault(file.stem, file)
    for transition in steps(files):
        old, new = (variables[transition[0], version] for version in transition[1:])
        yield from ((*transition, stem, "added") for stem in new.keys() - old.keys())
        yield from ((*transition, stem, "removed") for stem in old.keys() - new.keys())
        for stem in old.keys() & new.keys():
            if any(old[stem].get(name) != new[stem].get(name) for name in DEFINITION):
                yield *transition, stem, "edited"
            elif old[stem].file_path != new[stem].file_path:
                yield *transition, stem, "moved"


def version_policy(files) -> Iterator[tuple]:
    change_counts = Counter((change[:3], change[4]) for change in changes(files))
    for transition in steps(files):
        old, new = map(numbers, transition[1:])
        level = (
            "major" if old[0] != new[0] else "minor" if old[1] != new[1] else "patch"
        )
        counts = [
            change_counts[transition, kind]
            for kind in ("added", "removed", "edited", "moved")
        ]
        yield *transition, level, *counts, level == "patch" and any(counts[:2])


def lineage(files) -> Iterator[tuple]:
    name_counts = names(files)
    links = defaultdict(set)
    for file in filter_valid_files(files, "variables"):
        targets = (
            name for name in file.links() if name_counts[file.home, "variables", name]
        )
        links[file.home] |= {(file.stem.lower(), target) for target in targets}
    for version_key, edges in links.items():
        for variable in {source for source, _ in edges}:
            yield from (
                (*version_key, variable, *item)
                for item in bfs_distances(variable, edges).items()
            )


REFERENCE_IMPLEMENTATIONS = {
    "dictionary_export": exported,
    "load_dictionary_domains": options,
    "load_dictionary_forms": forms,
    "dictionary_lint": findings,
    "dictionary_optional_checks": optional_findings,
    "dictionary_dangling_links": dangling,
    "dictionary_formula_inputs": formula_inputs,
    "dictionary_unused_entries": unused,
    "equivalent_code_lists": equivalents,
    "dictionary_version_changes": changes,
    "dictionary_version_policy": version_policy,
    "variable_lineage": lineage,
}


@pytest.fixture
def odd_dictionaries(tables):
    files = [
        (*key, *file)
        for key, tree in EDGE_CASE_VERSIONS.items()
        for file in tree.items()
    ]
    columns = ("file_id", "study", "dict_version", "file_path", "body")
    return tables(
        dictionary_files=[dict(zip(columns, (n, *f))) for n, f in enumerate(files)]
    )


def load_reference_files(data_dir):
    return [DictionaryFile(**row) for row in read_rows(data_dir, "dictionary_files")]


@pytest.mark.parametrize("source", ["odd_dictionaries", "sample_dir"])
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(spark, request, name, source):
    data_dir = request.getfixturevalue(source)
    expected = list(REFERENCE_IMPLEMENTATIONS[name](load_reference_files(data_dir)))
    assert expected
    assert_rows_equal(discover_jobs()[name](spark, data_dir), expected)


def test_lint_writes_verdict_for_each_dictionary(spark, odd_dictionaries, tmp_path):
    dictionary_lint(spark, odd_dictionaries, str(tmp_path / "lint"))
    finding_counts = Counter(
        (row[1:3], row[4]) for row in findings(load_reference_files(odd_dictionaries))
    )
    expected = []
    for version_key, tree in EDGE_CASE_VERSIONS.items():
        counts = [finding_counts[version_key, check] for check in CHECKS]
        expected.append((*version_key, not any(counts), len(tree), *counts))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "lint" / "verdicts")), expected)


@pytest.fixture
def root(tmp_path):
    """Write the edge-case dictionary and two unrelated files to a directory and return its path."""
    root = tmp_path / "my dictionary"
    for path, body in {
        **EDGE_CASE_DICTIONARY,
        "package.json": "{}",
        "variables/notes.txt": "{}",
    }.items():
        file = root / path.replace("é", "50%")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body, encoding="utf-8")
    return root


def test_staged_dictionary_decodes_choice_labels(spark, table, root, tmp_path):
    (root / "variables" / "smoke.json").write_text(
        '{"type": "choices", "domain": "yesNo"}'
    )
    codebook = stage_dictionary(spark, root, tmp_path / "data", "demo", "0.1.0")
    assert sorted(codebook.toPandas().var_id) == ["age", "bmi", "long", "sex", "smoke"]
    visits = table("smoke int, age int", (1, 50), (7, 60))
    decoded = decode_choices(
        visits, ["age"], collect_declarations(codebook, visits.columns)
    )
    assert_rows_equal(
        decoded, [(50, "smoke", "1", "yes", True), (60, "smoke", "7", None, False)]
    )


def test_loads_dictionary_from_directory(spark, root):
    variables = load_variables(spark, str(root)).collect()
    assert len(variables) == 6
    (age,) = (variable for variable in variables if variable.var_id == "age")
    assert (age.folder, age.labels, age.commonly_used) == (
        "Body (size)/50% & co",
        ["a;b"],
        False,
    )
    yes_no = load_domains(spark, str(root)).where("domain_id = 'yesno'")
    assert_rows_equal(
        yes_no, [("yesno", 1, "1", "Yes", None), ("yesno", 2, "0", "No", None)]
    )
    assert_rows_equal(
        load_forms(spark, str(root)),
        [("intake", "intake", "Intake", ""), ("INTAKE", "intake", None, None)],
    )


def test_staging_accumulates_versions_without_skipping_files(spark, tmp_path):
    source = tmp_path / "dictionary"
    data_dir = str(tmp_path / "data")
    (source / "variables").mkdir(parents=True)
    for version, name, body in [
        ("0.1.0", "a", None),
        ("0.2.0", "b", None),
        ("0.2.0", "_bad", "{"),
    ]:
        (source / "variables" / f"{name}.json").write_text(
            body or json.dumps({"id": name, "type": "text"})
        )
        stage_dictionary(spark, str(source), data_dir, "demo", version)
    ids = [row["file_id"] for row in read_rows(data_dir, "dictionary_files")]
    assert len(ids) == len(set(ids)) == 4
    changes = discover_jobs()["dictionary_version_changes"](spark, data_dir)
    assert_rows_equal(changes, [("demo", "0.1.0", "0.2.0", "b", "added")])
    findings = dictionary_lint(spark, data_dir).select("file_path", "check_name")
    assert_rows_equal(
        findings, [("variables/_bad.json", check) for check in ("json", "name_format")]
    )


def test_release_gate_classifies_new_known_and_fixed_findings(
    spark, tables, table, tmp_path
):
    def build_numeric_variable(name, units, labels="ab"):
        return json.dumps(
            {"id": name, "type": "numeric", "units": units, "labels": list(labels)}
        )

    # The malformed files are synthetic test data.
    files = [
        ("a", "0.2.0", "variables/w.json", '{"type": "text", "units": "kg"}'),
        ("a", "0.2.0", "variables/e.json", build_numeric_variable("e", "")),
        ("a", "0.9.0", "variables/h.json", build_numeric_variable("h", "cm")),
        ("a", "0.9.0", "forms/gone.json", "{"),
        ("a", "0.10.0", "variables/Moved/h.json", build_numeric_variable("h", "cm")),
        (
            "a",
            "0.10.0",
            "variables/w.json",
            build_numeric_variable("w", "kg", labels="a"),
        ),
        ("a", "0.10.0", "variables/e.json", build_numeric_variable("e", "")),
        ("a", "draft", "variables/x.json", "{"),
        ("b", "1.0.0", "domains/Bad.json", "[]"),
        ("c", "1.0.0", "variables/h.json", build_numeric_variable("h", "cm")),
        ("d", "draft", "variables/x.json", "{"),
    ]
    columns = ("file_id", "study", "dict_version", "file_path", "body")
    data_dir = tables(
        dictionary_files=[
            dict(zip(columns, (n, *file))) for n, file in enumerate(files)
        ]
    )
    mandatory_check_findings = [
        ("a", "0.10.0", "forms", "gone", "json", "mended"),
        ("b", "1.0.0", "domains", "Bad", "name_format", "new"),
    ]
    default_config_findings = [
        ("a", "0.10.0", "variables", "h", "units", "known"),
        ("a", "0.10.0", "variables", "w", "two_labels", "new"),
        ("a", "0.10.0", "variables", "e", "units", "new"),
    ]
    gate_job = discover_jobs()["dictionary_release_gate"]
    verdicts_path = str(tmp_path / "verdicts")
    assert_rows_equal(
        gate_job(spark, data_dir, tmp_path),
        mandatory_check_findings + default_config_findings,
    )
    assert_rows_equal(
        spark.read.parquet(verdicts_path).select("study", "verdict"),
        zip("abcd", ["fail", "fail", "pass", "pass"]),
    )

    schema = (
        "study string, valid_units array<string>, longest_name int, fewest_labels int"
    )
    table(schema, ("a", ["kg", "cm", ""], 10, 1)).write.parquet(
        str(tmp_path / "settings")
    )
    assert_rows_equal(
        gate_job(spark, data_dir, tmp_path, str(tmp_path / "settings")),
        mandatory_check_findings,
    )
    assert_rows_equal(
        spark.read.parquet(verdicts_path).where("verdict = 'fail'").select("study"),
        [("b",)],
    )
