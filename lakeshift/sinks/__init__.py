"""Writers: the change lake, warehouse tables, archives, databases and topics."""
