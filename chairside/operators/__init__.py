"""Job logic as pure functions of a ``ClinicTables`` bundle."""
