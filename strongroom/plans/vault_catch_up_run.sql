FROM $vault_refresh_run
WHERE layer != 'raw'
