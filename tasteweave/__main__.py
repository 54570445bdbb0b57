from tasteweave.cli import main

raise SystemExit(main())
