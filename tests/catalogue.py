"""Registry of all built-in queries and their SQL equivalents, where defined."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

from termloom import plans

QUERIES, STATEMENTS = {}, {}
for _found in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
    _module = importlib.import_module(_found.name)
    for _name, _function in inspect.getmembers(_module, inspect.isfunction):
        _is_query = list(inspect.signature(_function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]
        if _is_query and not _name.startswith("_"):
            QUERIES[_name] = _function
            if hasattr(_module, f"{_name.upper()}_SQL"):
                STATEMENTS[_name] = getattr(_module, f"{_name.upper()}_SQL")
