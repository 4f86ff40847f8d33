from rollcall.cli import main

raise SystemExit(main())
