"""Every module imports without a running Spark session."""

import importlib
import pkgutil
import subprocess
import sys

import cohortflow


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(cohortflow.__path__, "cohortflow.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    result = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=str(cohortflow.__path__[0] + "/.."))
    assert result.returncode == 0, result.stderr[-2000:]
    assert importlib.import_module("cohortflow.queries")
