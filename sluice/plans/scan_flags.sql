-- Control log rows of the gate key.
SELECT seq, flag, ts FROM flag_log WHERE flag_key = 'standby_gate'
