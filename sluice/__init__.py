"""Store-and-forward gating of keyed transaction logs on Spark.

A transaction log (account-keyed records spread over lanes) is gated by a
control log that carries one flag: ``ACTIVE`` holds records, ``INACTIVE``
lets them pass. Held records are released, per lane, by the next record that
finds the gate open. The package offers the batch form of that job and of its
variants, the views built on its output, the supporting record and control-log
operators, and Structured Streaming forms with checkpointed state.

Layout:

* ``sources``    -- explicit-schema readers and idempotent writers.
* ``functions``  -- column expressions (gate predicates, stamping, envelopes).
* ``operators``  -- DataFrame -> DataFrame operators (as-of join, gate, views).
* ``plans``      -- runnable jobs that read a table folder and return a result.
* ``streaming``  -- standing-query forms of the jobs.
"""

__all__ = ["GATE_KEY", "LANES", "__version__"]

# Library version. Job outputs and stream checkpoints live under a folder
# named after it, so a new version never resumes an older version's state.
__version__ = "0.2.0"

# Control key whose updates drive the gate.
GATE_KEY = "standby_gate"

# Number of lanes (input log partitions).
LANES = 6
