"""Ship worker-side code with the task instead of requiring an install on executors.

Modules whose functions run inside Arrow UDFs register themselves here so that
cloudpickle serialises those functions by value.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
