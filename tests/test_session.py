"""Tests for the worker-side guarantees of the Spark session helpers."""

import subprocess
import sys

from rolesieve.session import broadcast
from rolesieve.sources.lexicons import Lexicons

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["rolesieve"] = None
print(*pickle.load(open(sys.argv[1], "rb")).terms("list"))
"""


def test_broadcast_object_works_without_package_installed(spark):
    broadcast_lexicons = broadcast(spark, Lexicons({"list": ["b", "a"]}))
    command = [
        sys.executable,
        "-c",
        UNPICKLE_WITHOUT_PACKAGE_SCRIPT,
        broadcast_lexicons._path,
    ]
    assert subprocess.check_output(command, text=True) == "a b\n"
