from lakeferry.cli import main

raise SystemExit(main())
