"""Column expressions shared by the engine's queries (all JVM-side built-ins)."""

from marquee.functions.expressions import *
