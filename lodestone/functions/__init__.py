"""Column expressions shared by the jobs; all are built-in Spark functions."""
from lodestone.functions.net import ipv4_number
from lodestone.functions.time import wall_clock

__all__ = [
    "ipv4_number",
    "wall_clock",
]
