"""Reports on business performance, shopkeepers, ledgers and app usage."""
