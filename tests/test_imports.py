"""Every module of the library can be loaded by itself."""

import importlib
import pkgutil

import pytest

import panelcast


@pytest.mark.parametrize("name", [m.name for m in pkgutil.walk_packages(panelcast.__path__, "panelcast.")])
def test_module_loads(name):
    importlib.import_module(name)
