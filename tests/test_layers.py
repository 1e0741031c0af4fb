"""Test that dependencies between packages follow the layer order."""

import ast
import subprocess
import sys
from pathlib import Path

import pytest

import tillstar

# Each layer may import from the layers listed before it.
LAYERS = """session functions sources operators sinks plans loading changes exports reports quality
    models warehouse streaming""".split()


def test_cli_imports_only_data_mart_packages():
    script = (
        "import sys, tillstar.cli; print(*[m for m in sys.modules if 'tillstar.' in m])"
    )
    root = Path(tillstar.__file__).parents[1]
    modules = subprocess.check_output(
        [sys.executable, "-c", script], cwd=root, text=True
    ).split()
    assert {module.split(".")[1] for module in modules} == {*LAYERS, "jobs", "cli"}


@pytest.mark.parametrize("layer", LAYERS[1:])
def test_package_imports_only_lower_layers(layer):
    imported_layers = {
        node.module.split(".")[1]
        for file in (Path(tillstar.__file__).parent / layer).glob("*.py")
        for node in ast.walk(ast.parse(file.read_text(encoding="utf-8")))
        if isinstance(node, ast.ImportFrom) and node.module.startswith("tillstar.")
    }
    assert imported_layers <= set(LAYERS[: LAYERS.index(layer) + 1])
