"""Every module imports before any Spark session exists."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import importlib, pkgutil, sys
sys.path.insert(0, {root!r})
import ledgerline
for module in pkgutil.walk_packages(ledgerline.__path__, "ledgerline."):
    importlib.import_module(module.name)
from pyspark import SparkContext
assert SparkContext._active_spark_context is None
print("ok")
"""


def test_modules_import_without_a_session():
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=ROOT)], capture_output=True, text=True,
                         timeout=300)
    assert out.returncode == 0 and out.stdout.strip() == "ok", out.stderr[-2000:]
